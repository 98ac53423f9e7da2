"""Raw CSV files against the rows they were written from. All values are made up to stress the format."""

from emberscope.plans.intake import column_profile, raw_csv_intake
from emberscope.plans.cleaning import area_profile
from emberscope.sources.tables import RAW_SCHEMAS, read_raw

ODD_TEXTS = ["007", " padded ", "a, b", 'say "hi"', '"', "back\\slash\\", "\\N", "two\nlines", "carriage\rreturn", "win\r\ndows",
             "NA", "null", "#hash", "", None, "é", "'", "\ttab", "x" * 200_000]


def field(value):
    return "" if value is None else '"' + str(value).replace('"', '""') + '"'


def write_csv(path, columns, rows):
    with open(path, "w", newline="", encoding="utf-8") as out:
        out.write("\n".join([",".join(columns), *[",".join(map(field, row)) for row in rows]]) + "\n")


def test_texts_stay_as_spelled_whatever_the_column_order(spark, tmp_path):
    write_csv(tmp_path / "parcels.csv", ["extra", "BLOCKCE10", "GEOID10", "PIN", "MAPBLOCKLOT", "TRACTCE10"],
              [("e", 1000 + i, text, text, None, "no number" if i == 3 else i) for i, text in enumerate(ODD_TEXTS)])
    rows = read_raw(spark, str(tmp_path), "parcels", "csv")
    assert rows.schema == RAW_SCHEMAS["parcels"]
    found = {r.BLOCKCE10 - 1000: r for r in rows.collect()}
    assert [found[i].PIN for i in range(len(ODD_TEXTS))] == ODD_TEXTS
    assert [found[i].GEOID10 for i in range(len(ODD_TEXTS))] == ODD_TEXTS
    assert found[3].TRACTCE10 is None and found[4].TRACTCE10 == 4 and found[0].MAPBLOCKLOT is None


def test_profile_counts_nulls_and_distinct_values(spark):
    rows = [("a", float("nan")), ("A", 0.0), ("a", -0.0), ("", None), (None, float("nan")), ("a ", 1.0)]
    table = spark.createDataFrame(rows, "column string, value double")
    assert {tuple(r) for r in column_profile(table).collect()} == {("column", 6, 1, 4), ("value", 6, 1, 3)}
    assert {tuple(r) for r in column_profile(table.limit(0)).collect()} == {("column", 0, 0, 0), ("value", 0, 0, 0)}


def test_loaded_tables_serve_as_inputs(spark, odd, tmp_path):
    csv_dir, out = tmp_path / "csv", str(tmp_path / "tables")
    csv_dir.mkdir()
    for name, schema in RAW_SCHEMAS.items():
        write_csv(csv_dir / f"{name}.csv", schema.names, map(tuple, read_raw(spark, odd, name).collect()))
    profile = raw_csv_intake(spark, str(csv_dir), out)
    assert profile.count() == sum(len(s) for s in RAW_SCHEMAS.values())
    for name in RAW_SCHEMAS:
        given, loaded = read_raw(spark, odd, name), read_raw(spark, out, name)
        assert given.exceptAll(loaded).isEmpty() and loaded.exceptAll(given).isEmpty(), name
    assert sorted(map(str, area_profile(spark, out).collect())) == sorted(map(str, area_profile(spark, odd).collect()))
