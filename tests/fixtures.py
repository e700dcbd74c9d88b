"""A tiny clinic written as Parquet exports; every row is made up for the tests."""

from __future__ import annotations

import os
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

S = pa.string()


def _write(folder, name, schema, rows):
    cols = {f.name: [r[i] for r in rows] for i, f in enumerate(schema)}
    pq.write_table(pa.table(cols, schema=schema), os.path.join(folder, f"{name}.parquet"))


def write_clinic(folder, invoices=None, payments=None, patients=None, staff=None, quotes=None,
                 appointments=None, treatments=None):
    """Write the seven exports; each argument is a list of row tuples in export column order."""
    os.makedirs(folder, exist_ok=True)
    _write(folder, "facturas_silver", pa.schema([
        ("id_factura", S), ("fecha_factura", S), ("id_paciente", pa.int64()), ("nif", S), ("localidad", S),
        ("cp", pa.int32()), ("pais", S), ("tratamiento", S), ("fecha_tratamiento", S),
        ("dias_hasta_facturacion", pa.int32()), ("profesional", S), ("metodo_de_pago", S),
        ("importe", pa.decimal128(12, 2)), ("importe_iva", pa.decimal128(12, 2))]), invoices or [])
    _write(folder, "cobros_silver", pa.schema([
        ("id_cobro", pa.int64()), ("fecha_cobro", S), ("id_paciente", pa.int64()), ("cobro_tratamiento", S),
        ("metodo_de_pago", S), ("tratamiento", S), ("fecha_tratamiento", S), ("facturado", S),
        ("pago_completo", S), ("pago_pendiente", S), ("profesional", S), ("total_cobro", S)]), payments or [])
    _write(folder, "pacientes_silver", pa.schema([
        ("id_paciente", S), ("fecha_nacimiento", S), ("edad", S), ("calle", S), ("localidad", S), ("cp", S),
        ("pais", S), ("movil", S), ("sexo", S), ("fecha_alta", S)]), patients or [])
    _write(folder, "profesionales_silver", pa.schema([("nombre_profesional", S), ("especialidad", S)]),
           staff or [])
    _write(folder, "presupuestos_silver", pa.schema([
        ("id_presupuesto", S), ("id_paciente", S), ("estado_presupuesto", S), ("motivo_rechazo", S),
        ("fecha_inicio", S), ("estado", S), ("tarifa", S), ("vencimiento", S), ("enviado", S),
        ("cobro_total", S), ("cobro_total_iva", S)]), quotes or [])
    _write(folder, "citas_silver", pa.schema([
        ("cita", S), ("hora_inicio", S), ("hora_fin", S), ("duracion_cita", S), ("estado", S), ("paciente", S),
        ("telefono", S), ("profesional", S), ("gabinete", S), ("tratamiento", S), ("tipo_de_cita", S),
        ("observaciones", S)]), appointments or [])
    _write(folder, "tratamientos_silver", pa.schema([
        ("id_tratamiento", S), ("id_paciente", S), ("dientes", S), ("nro_dientes", S), ("fecha_inicio", S),
        ("fecha_fin", S), ("profesional", S), ("estado_tratamiento", S)]), treatments or [])


def inv(i, fecha, paciente, label, lag, staff, amount):
    return (i, fecha, paciente, None, "Villa", 28001, "España", label, fecha, lag, staff, "Tarjeta",
            None if amount is None else Decimal(amount), Decimal("0.00"))


def pay(i, total, method, fecha="10/01/2026", paciente=1, label="001 - Higiene", staff="Ana Prueba"):
    return (i, fecha, paciente, total, method, label, fecha, "Sí", "Sí", "0.00", staff, total)


def patient(pid, edad, localidad="villa"):
    return (pid, "01/01/2000", edad, "Calle Falsa, 1", localidad, "28001", "España", "600000000", "Mujer",
            "01/01/2026")


def quote(qid, status, amount, paciente="1"):
    return (qid, paciente, status, "-", "10/01/2026", "Aceptado", "General", "10/02/2026", "Sí", amount, amount)


def visit(paciente, fecha, estado):
    return (fecha, "09:00", "09:30", "30", estado, paciente, "600000000", "Ana Prueba", "Gabinete 1",
            "001 - Higiene", "Revisión", None)


HAND = dict(
    invoices=[
        inv("2026-00001", "05/01/2026", 1, "001 - Higiene", 0, "Dra. Ana Prueba", "50.00"),
        inv("2026-00002", "20/01/2026", 2, "001 - Higiene", 2, "Ana Prueba", "50.00"),
        inv("2026-00003", "3/2/2026", 1, "002 - Ortodoncia - fase 1", 31, "Dr. Luis Ejemplo", "300.00"),
        inv("2026-00004", "10/02/2026", 9, "Revision", 0, "Otro", "25.00"),
        inv("2026-00005", "01/04/2026", 3, "002 - Ortodoncia", 30, "Dra. Ana Prueba", "75.01"),
    ],
    payments=[pay(1, "50.00", "Tarjeta"), pay(2, "0", "Tarjeta"), pay(3, "-20", "Efectivo"),
              pay(4, None, "Tarjeta"), pay(5, "40.00", "Efectivo")],
    patients=[patient("1", "25"), patient("2", ""), patient("3", "60"),
              (None, None, None, None, None, None, None, None, None, None)],
    staff=[("Ana Prueba", "Dentista"), ("Luis Ejemplo", "Ortodoncista")],
    quotes=[quote("1", "accepted", "1.234,50"), quote("2", "ACCEPTED", "100,00"), quote("3", "rejected", "80"),
            quote("4", "pending", ""), quote("", "accepted", "9,00")],
    appointments=[visit("1", "2026-01-05", "realizada"), visit("2", "2026-01-18", "realizada"),
                  visit("1", "2026-02-03", "cancelada"), visit("3", "2026-03-02", "no-show")],
    treatments=[("001", "1", "11, 12", "2", "05/01/2026", None, "Ana Prueba", "En curso")],
)
