"""Exports as CSV files, with the separators and quoting that practice software writes.  All rows are made up."""
import pytest

from molar.plans.clinic import Clinic
from molar.sources.silver import read_silver

STAFF = ["nombre_profesional{s}Especialidad ", '"Eva ""La Jefa""{s} Soto"{s}Dentista', "Luis Ejemplo{s}"]


@pytest.mark.parametrize("sep", [";", ","])
@pytest.mark.parametrize("name", ["profesionales_silver.csv", "profesionales_silver/part-0.csv"])
def test_staff_file(spark, tmp_path, sep, name):
    path = tmp_path / name
    path.parent.mkdir(exist_ok=True)
    path.write_text("\n".join(STAFF).format(s=sep), encoding="utf-8-sig")
    got = Clinic(spark, str(tmp_path), fmt="csv", sep=sep).professionals.orderBy("id_profesional").collect()
    assert [tuple(r) for r in got] == [(1, f'Eva "La Jefa"{sep} Soto', "Dentista"), (2, "Luis Ejemplo", None)]


def test_wrong_separator_is_an_error(spark, tmp_path):
    (tmp_path / "profesionales_silver.csv").write_text("\n".join(STAFF).format(s=";"))
    with pytest.raises(ValueError, match="separator"):
        read_silver(spark, str(tmp_path), "profesionales_silver", fmt="csv", sep=",")
