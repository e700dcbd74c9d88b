"""Runnable jobs: each takes a session and the folder holding the exports.

Every function reads the exports it needs from ``source`` (one Parquet file
per table, ``<source>/<table>.parquet``), runs one operator chain and returns
its result as a DataFrame.  Jobs that write (the warehouse refreshes, the CSV
export, the partitioned facts, the streams) put their output under the
shared checkpoint folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import hashlib
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from molar.operators import (agenda, clean, drivers, facts as FA, followup, kpis as K, quality as Q, receivables as R,
                             segments, stats as M)
from molar.plans import legacy as L, warehouse as W
from molar.plans.clinic import Clinic
from molar.session import shared_dir
from molar.sources import export as E
from molar.sources.pseudonyms import write_pseudonymous
from molar.sources.publish import new_run_id
from molar.sources.silver import SILVER_TABLES, load_report, read_export, table_path
from molar.streaming import running as S


def _out(spark: SparkSession, name: str) -> str:
    return f"{shared_dir(spark)}/molar/{name}"


def input_fingerprint(spark: SparkSession, source: str, tables=SILVER_TABLES) -> str:
    """Identity of the inputs (paths, sizes, modification times) for resumable run ids."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    h = hashlib.sha256()
    for t in tables:
        p = jvm.org.apache.hadoop.fs.Path(table_path(source, t))
        fs = p.getFileSystem(conf)
        it = fs.listFiles(p, True)
        while it.hasNext():
            s = it.next()
            h.update(f"{s.getPath()}|{s.getLen()}|{s.getModificationTime()};".encode())
    return "in-" + h.hexdigest()[:16]


# ---------------------------------------------------------------- sources and sinks

def load_silver(spark: SparkSession, source: str) -> DataFrame:
    return load_report(spark, source)


def export_silver_csv(spark: SparkSession, source: str) -> DataFrame:
    tables = {t: read_export(spark, source, t) for t in SILVER_TABLES}
    return E.export_csv(tables, _out(spark, f"csv/{new_run_id()}"))


def publish_facts_by_month(spark: SparkSession, source: str) -> DataFrame:
    return W.publish_facts_by_month(spark, Clinic(spark, source), _out(spark, "facts"))


def register_kpi_views(spark: SparkSession, source: str) -> DataFrame:
    return W.register_kpi_views(Clinic(spark, source))


def warehouse_build(spark: SparkSession, source: str) -> DataFrame:
    tables, _ = W.build_warehouse(spark, source, _out(spark, "warehouse"))
    return tables


def warehouse_rerun_after_stop(spark: SparkSession, source: str) -> DataFrame:
    """The refresh under a run id fixed by the inputs: a rerun resumes a stopped one."""
    run_id = input_fingerprint(spark, source)
    tables, _ = W.build_warehouse(spark, source, _out(spark, "warehouse_resumable"), run_id=run_id)
    return tables


def legacy_warehouse_build(spark: SparkSession, source: str) -> DataFrame:
    return L.build(spark, Clinic(spark, source), _out(spark, f"legacy/{new_run_id()}"))


def export_quarantine(spark: SparkSession, source: str) -> DataFrame:
    return W.quarantine(spark, source, _out(spark, f"quarantine/{new_run_id()}"))


# ---------------------------------------------------------------- gold

def gold_appointments(spark, source):
    return Clinic(spark, source).appointments_gold


def gold_payments(spark, source):
    return Clinic(spark, source).payments


def gold_invoices(spark, source):
    return Clinic(spark, source).invoices


def gold_quotes(spark, source):
    return Clinic(spark, source).quotes


def gold_professionals(spark, source):
    return Clinic(spark, source).professionals


def gold_treatments(spark, source):
    return Clinic(spark, source).treatments


def gold_patients(spark, source):
    return Clinic(spark, source).patients


def anonymize_patients(spark, source):
    return clean.anonymize(Clinic(spark, source).patients, ("calle", "movil", "fecha_nacimiento"))


def anonymize_invoices(spark, source):
    return clean.anonymize(Clinic(spark, source).invoices, ("nif",))


def anonymize_delivery(spark: SparkSession, source: str, secret: bytes | None = None) -> DataFrame:
    """All exports without what identifies a patient, under codes that only the holder of ``secret`` can make again.

    Pass the same secret to give a patient the same code in later deliveries; without one, a new one is drawn and forgotten.
    """
    tables = {t: read_export(spark, source, t) for t in SILVER_TABLES}
    return write_pseudonymous(tables, _out(spark, f"anonymous/{new_run_id()}"), secret or secrets.token_bytes(32))


# ---------------------------------------------------------------- dimensions and merges

def dim_patient(spark, source):
    return Clinic(spark, source).dim_patient


def dim_professional(spark, source):
    return Clinic(spark, source).dim_professional


def dim_treatment(spark, source):
    return Clinic(spark, source).dim_treatment


def dim_treatment_label(spark, source):
    return Clinic(spark, source).dim_label


def dim_calendar(spark, source):
    return Clinic(spark, source).calendar


def _standing(spark: SparkSession, source: str, name: str) -> DataFrame:
    """A table of the legacy model that remembers what earlier runs over the same folder have put there."""
    folder = hashlib.sha256(source.encode()).hexdigest()[:16]
    table = L.apply_delivery(spark, Clinic(spark, source), _out(spark, f"standing/{folder}/{name}"), (name,))[name]
    return table.drop("entrega", "huella")


def dim_observed_dates(spark, source):
    return _standing(spark, source, "dim_tiempo")


def merge_patients(spark, source):
    return _standing(spark, source, "dim_paciente")


def merge_treatments(spark, source):
    return _standing(spark, source, "dim_tratamiento")


def merge_professionals(spark, source):
    return _standing(spark, source, "dim_profesional")


def merge_appointments(spark, source):
    return _standing(spark, source, "dim_citas")


# ---------------------------------------------------------------- facts and audits

def fact_payments(spark, source):
    return Clinic(spark, source).fact_payments


def fact_invoices(spark, source):
    return Clinic(spark, source).fact_invoices


def fact_ledger(spark, source):
    c = Clinic(spark, source)
    return FA.fact_ledger(c.invoices, c.payments, c.quotes_with_flags)


def fact_key_misses(spark, source):
    c = Clinic(spark, source)
    return FA.key_misses(c.payments, c.invoices, c.patient_keys, c.staff)


def audit_primary_keys(spark, source):
    c = Clinic(spark, source)
    return Q.audit_primary_keys([
        ("dim_paciente", "id_paciente_sk", c.dim_patient),
        ("dim_profesional", "id_profesional_sk", c.dim_professional),
        ("dim_tratamiento", "id_tratamiento_sk", c.dim_treatment),
        ("dim_tratamiento_fact", "id_tratamiento_fact_sk", c.dim_label),
        ("dim_fecha", "fecha", c.calendar),
        ("facturas_silver", "id_factura", c.silver("facturas_silver")),
        ("cobros_silver", "id_cobro", c.silver("cobros_silver")),
        ("presupuestos_silver", "id_presupuesto", c.silver("presupuestos_silver")),
    ])


def audit_foreign_keys(spark, source):
    """The eight fact-to-dimension references, audited on written copies of the star schema.

    Facts and dimensions are written once under the shared folder (cutting
    their lineage), so each of the eight checks scans a table instead of
    rebuilding a fact with its dense ids and key joins.
    """
    from molar.sources.publish import Refresh
    c = Clinic(spark, source)
    refresh = Refresh(spark, _out(spark, "audits"))
    written = refresh.write_many({
        "dim_paciente": c.dim_patient, "dim_profesional": c.dim_professional,
        "dim_tratamiento": c.dim_treatment, "dim_tratamiento_fact": c.dim_label, "dim_fecha": c.calendar,
        "fact_cobros": c.fact_payments, "fact_facturacion": c.fact_invoices})
    refresh.commit()
    _, fk = W.key_audits({n: written[n] for n in W.DIMENSIONS}, {n: written[n] for n in W.FACTS})
    return fk


def audit_not_null(spark, source):
    c = Clinic(spark, source)
    return Q.audit_not_null(c.silver("facturas_silver"), c.silver("tratamientos_silver"),
                            c.silver("presupuestos_silver"))


def audit_domains(spark, source):
    c = Clinic(spark, source)
    return Q.audit_domains(c.silver("tratamientos_silver"), c.silver("presupuestos_silver"))


def audit_types(spark, source):
    return W.type_audit(spark, source)


def duplicate_patient_conflicts(spark, source):
    return Q.duplicate_patient_conflicts(Clinic(spark, source).patients)


# ---------------------------------------------------------------- revenue

def revenue_total(spark, source):
    return K.revenue_total(Clinic(spark, source).lines)


def revenue_monthly(spark, source):
    c = Clinic(spark, source)
    return K.revenue_monthly(c.lines, c.start, c.end)


def revenue_by_month(spark, source):
    c = Clinic(spark, source)
    return K.revenue_by_month(c.lines, c.start, c.end)


def best_months(spark, source):
    c = Clinic(spark, source)
    return K.best_months(c.lines, c.start, c.end)


def revenue_growth(spark, source):
    c = Clinic(spark, source)
    return K.revenue_growth(c.lines, c.start, c.end)


def revenue_by_term(spark, source):
    return K.revenue_by_term(Clinic(spark, source).lines)


def revenue_ratios(spark, source):
    c = Clinic(spark, source)
    return K.revenue_ratios(c.lines, c.patient_keys, c.appointments)


def monthly_scorecard(spark, source):
    c = Clinic(spark, source)
    return K.monthly_scorecard(c.lines, c.patient_keys, c.appointments, c.calendar_months, c.start, c.end)


def invoiced_vs_collected_monthly(spark, source):
    c = Clinic(spark, source)
    return K.invoiced_vs_collected_monthly(c.lines, c.payment_lines, c.start, c.end)


# ---------------------------------------------------------------- patients

def revenue_per_patient(spark, source):
    c = Clinic(spark, source)
    return K.revenue_per_patient(c.lines, c.patient_keys)


def top_patients(spark, source):
    c = Clinic(spark, source)
    return K.top_patients(c.lines, c.patient_keys)


def recurring_patients(spark, source):
    c = Clinic(spark, source)
    return K.recurring_patients(c.lines, c.patient_keys)


def patient_value_ranking(spark, source):
    c = Clinic(spark, source)
    return K.patient_value_ranking(c.lines, c.patient_keys)


def patient_balance(spark, source):
    c = Clinic(spark, source)
    return K.patient_balance(c.lines, c.payments, c.patient_keys)


def active_patients_monthly(spark, source):
    c = Clinic(spark, source)
    return K.active_patients_monthly(c.lines, c.patient_keys, c.start, c.end)


def active_patients_monthly_approx(spark, source):
    c = Clinic(spark, source)
    return K.active_patients_monthly_approx(c.lines, c.patient_keys, c.start, c.end)


def patient_age_bands(spark, source):
    c = Clinic(spark, source)
    return K.patient_age_bands(c.lines, c.patient_attributes)


def outstanding_balance(spark, source):
    return R.outstanding_balance(Clinic(spark, source).silver("cobros_silver"))


def receivables_ageing(spark, source):
    """Repeated rows of an export are copies of one invoice line or payment here."""
    invoices, payments = (Clinic(spark, source).silver(t).distinct() for t in ("facturas_silver", "cobros_silver"))
    return R.receivables_ageing(clean.clean_invoices(invoices), clean.clean_payments(payments))


def patient_segments(spark, source):
    return segments.patient_segments(Clinic(spark, source).invoices)


def recall_list(spark, source):
    c = Clinic(spark, source)
    return followup.recall_list(c.appointments, c.patients)


def average_ticket(spark, source):
    return K.average_ticket(Clinic(spark, source).lines)


# ---------------------------------------------------------------- treatments and staff

def treatment_sales(spark, source):
    return K.treatment_sales(Clinic(spark, source).lines)


def best_selling_treatments(spark, source):
    return K.best_selling_treatments(Clinic(spark, source).lines)


def treatment_ticket(spark, source):
    return K.treatment_ticket(Clinic(spark, source).lines)


def treatment_ranking(spark, source):
    return K.treatment_ranking(Clinic(spark, source).lines)


def treatment_concentration(spark, source):
    return K.treatment_concentration(Clinic(spark, source).lines)


def unbilled_treatments(spark, source):
    c = Clinic(spark, source)
    return R.unbilled_treatments(c.silver("tratamientos_silver"), c.invoices)


def professional_ticket(spark, source):
    c = Clinic(spark, source)
    return K.professional_ticket(c.lines, c.staff)


def professional_revenue(spark, source):
    c = Clinic(spark, source)
    return K.professional_revenue(c.lines, c.staff)


def professional_collections(spark, source):
    c = Clinic(spark, source)
    return K.professional_collections(c.payment_lines, c.staff)


def collections_by_method(spark, source):
    return K.collections_by_method(Clinic(spark, source).payment_lines)


# ---------------------------------------------------------------- quotes, appointments, lag

def quote_acceptance(spark, source):
    return K.quote_acceptance(Clinic(spark, source).quotes)


def quote_conversion(spark, source):
    c = Clinic(spark, source)
    return R.quote_conversion(c.quotes, c.invoices)


def quote_rejection_reasons(spark, source):
    return K.quote_rejection_reasons(Clinic(spark, source).quotes)


def appointment_status(spark, source):
    return K.appointment_status(Clinic(spark, source).appointments)


def appointment_funnel(spark, source):
    return K.appointment_funnel(Clinic(spark, source).appointments)


def weekday_activity(spark, source):
    return K.weekday_activity(Clinic(spark, source).appointments)


def professional_attendance(spark, source):
    c = Clinic(spark, source)
    return K.professional_attendance(c.appointments, c.staff)


def staff_double_bookings(spark, source):
    return agenda.double_bookings(Clinic(spark, source).silver("citas_silver"))


def cohort_retention(spark, source):
    return K.cohort_retention(Clinic(spark, source).appointments)


def new_patients_monthly(spark, source):
    return K.new_patients_monthly(Clinic(spark, source).appointments)


def new_vs_returning(spark, source):
    return K.new_vs_returning(Clinic(spark, source).appointments)


def acquisition_trend(spark, source):
    return K.acquisition_trend(Clinic(spark, source).appointments)


def billing_lag(spark, source):
    return K.billing_lag(Clinic(spark, source).invoices)


def billing_lag_range(spark, source):
    return K.billing_lag_range(Clinic(spark, source).invoices)


def billing_lag_median_approx(spark, source):
    return K.billing_lag_quartiles_approx(Clinic(spark, source).invoices)


# ---------------------------------------------------------------- statistics and regression

def profile_columns(spark, source):
    return M.profile_columns(Clinic(spark, source).fact_invoices)


def describe_numeric(spark, source):
    return M.describe_numeric(Clinic(spark, source).lines, ["ingreso", "importe_iva"])


def density_histogram(spark, source):
    return M.density_histogram(Clinic(spark, source).lines, "ingreso")


def kernel_density(spark, source):
    return M.kernel_density(Clinic(spark, source).lines, "ingreso")


def kernel_density_binned(spark, source):
    return M.kernel_density(Clinic(spark, source).lines, "ingreso", resolution=1.0)


def _features(c: Clinic) -> DataFrame:
    return M.age_revenue_features(c.fact_invoices, c.dim_patient, M.median_age(c.lines, c.patient_attributes))


def age_revenue_features(spark, source):
    return _features(Clinic(spark, source))


def train_test_split(spark, source):
    return M.train_test_split(_features(Clinic(spark, source)))


def _model(split: DataFrame) -> dict:
    return M.fit_linear(split.where(F.col("conjunto") == "train")).first().asDict()


def fit_linear(spark, source):
    split = M.train_test_split(_features(Clinic(spark, source)))
    return M.fit_linear(split.where(F.col("conjunto") == "train"))


def predict_linear(spark, source):
    split = M.train_test_split(_features(Clinic(spark, source)))
    return M.predict_linear(split.where(F.col("conjunto") == "test"), _model(split))


def regression_metrics(spark, source):
    split = M.train_test_split(_features(Clinic(spark, source)))
    return M.regression_metrics(M.predict_linear(split.where(F.col("conjunto") == "test"), _model(split)))


def age_revenue_regression(spark, source):
    """Publish the invoice fact, then fit and score revenue on age from the published table."""
    from molar.sources.publish import Refresh
    c = Clinic(spark, source)
    refresh = Refresh(spark, _out(spark, "regression"))
    fact = refresh.write("fact_facturacion", c.fact_invoices)
    dim = refresh.write("dim_paciente", c.dim_patient)
    split = M.train_test_split(M.age_revenue_features(fact, dim, M.median_age(c.lines, c.patient_attributes)))
    split = refresh.write("regression_split", split)
    model = M.fit_linear(split.where(F.col("conjunto") == "train")).first().asDict()
    metrics = M.regression_metrics(M.predict_linear(split.where(F.col("conjunto") == "test"), model))
    counts = split.agg(F.count_if(F.col("conjunto") == "train").alias("n_train"),
                       F.count_if(F.col("conjunto") == "test").alias("n_test"))
    row = K.one_row(counts, metrics.drop("n"))
    result = row.select(F.col("n_train").cast("bigint"), F.col("n_test").cast("bigint"),
                        F.lit(model["pendiente"]).cast("double").alias("pendiente"),
                        F.lit(model["intercepto"]).cast("double").alias("intercepto"),
                        "r2", "mae", "mse", "rmse")
    out = refresh.write("modelo_edad_ingreso", result)
    refresh.commit()
    return out


def revenue_drivers(spark, source):
    c = Clinic(spark, source)
    return drivers.revenue_drivers(c.lines, c.patient_attributes, c.staff, M.median_age(c.lines, c.patient_attributes))


# ---------------------------------------------------------------- streams

def appointment_status_stream(spark, source):
    return S.appointment_status_stream(spark, table_path(source, "citas_silver"),
                                       _out(spark, f"streams/appointment_status/{new_run_id()}"))


def revenue_monthly_stream(spark, source):
    return S.revenue_monthly_stream(spark, table_path(source, "facturas_silver"),
                                    _out(spark, f"streams/revenue_monthly/{new_run_id()}"))


def new_patients_stream(spark, source):
    return S.new_patients_stream(spark, table_path(source, "citas_silver"),
                                 _out(spark, f"streams/new_patients/{new_run_id()}"))
