"""Operators for preparing text corpora: deduplication, fingerprints, decontamination,
sharding, language-model scores, language, toxicity, packing, HTML text and licences."""
