"""molar: a Spark-native analytics warehouse for appointment-based dental clinics.

The package turns raw exports of a clinic's practice software (appointments,
payments, invoice lines, patients, quotes, staff and treatment plans) into
typed gold tables, a star schema with audited keys, and revenue, treatment,
quote, attendance, acquisition and billing-lag indicators.  Every operator is a
``DataFrame -> DataFrame`` function built from Spark's own relational
operators, so the same code runs on a laptop and on a large cluster.
"""

__version__ = "0.1.0"
