"""Code table CSVs as published: byte-order mark, CRLF, quoted commas, kept blanks."""

from freightstats.sources.csv import DIALECT, land_files, read_code_csv, read_shipments_csv, stage_dataset
from freightstats.sources.tables import load_dataset, read_shipments

from .conftest import dataset


def test_code_csv_keeps_labels_and_reads_padded_keys(spark, scratch):
    path = f"{scratch}/modes.csv"
    # Made-up labels in the published file layout.
    text = '﻿ModeCode,Description\r\n00,Withheld\r\n3,"Road, hired carrier"\r\n4,"Two  blanks "'
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)
    rows = {r["mode_code"]: r["description"] for r in read_code_csv(spark, path, "mode_codes").collect()}
    assert rows == {0: "Withheld", 3: "Road, hired carrier", 4: "Two  blanks "}


def test_area_csv_keeps_template_state_code(spark, scratch):
    path = f"{scratch}/areas.csv"
    text = "﻿MACode,StateCode,CFSArea,MAType,Description\r\n0,NN,NN-00000,R,Template\r\n142,01,01-142,C,\"A, B\""
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)
    rows = read_code_csv(spark, path, "area_codes").collect()
    assert [r["state_code"] for r in rows] == ["NN", "01"]
    assert rows[1]["cfs_area"] == "01-142" and rows[1]["description"] == "A, B"


def test_shipments_csv_round_trip(spark, scratch):
    src = read_shipments(spark, dataset("sf0.001")).drop("src_file", "loaded_at")
    src.write.options(**DIALECT).csv(f"{scratch}/ship.txt")
    back = read_shipments_csv(spark, f"{scratch}/ship.txt").drop("src_file", "loaded_at")
    assert sorted(map(str, back.collect())) == sorted(map(str, src.collect()))


def test_stage_dataset_lands_every_table(spark, scratch):
    ds = load_dataset(spark, dataset("sf0.001"))
    stage_dataset(ds, f"{scratch}/staged", {"shipments": ["quarter"]})
    again = load_dataset(spark, f"{scratch}/staged")
    assert again.shipments.count() == ds.shipments.count()
    assert again.state_codes.count() == ds.state_codes.count()


def test_landed_files_keep_every_value(spark, scratch):
    # Made-up labels with all that may go wrong on the way through a file.
    labels = ["a, b", ' "quoted" ', "two\nlines\r\nand more", "", None, "ends in \\", "é"]
    codes = spark.createDataFrame([(label, k) for k, label in enumerate(labels)], "Description string, MODE_CODE int")
    for _ in range(2):
        codes.write.mode("overwrite").options(**DIALECT).csv(f"{scratch}/modes.csv")
        found = {r.column_name: r for r in land_files(spark, {"mode_codes": f"{scratch}/modes.csv"}, f"{scratch}/landed").collect()}
        landed = {r.mode_code: r.description for r in spark.read.parquet(f"{scratch}/landed/mode_codes.parquet").collect()}
        assert landed == dict(enumerate(labels))
    text, number = found["description"], found["mode_code"]
    assert (text.table_name, text.column_type, text.n_rows, text.n_filled, text.n_distinct, text.total) == ("mode_codes", "string", 7, 6, 6, None)
    assert text.n_characters == sum(len(label or "") for label in labels)
    assert (number.column_type, number.n_distinct, number.total, number.n_characters) == ("int", 7, 21.0, None)


def test_an_empty_file_lands_as_an_empty_table(spark, scratch):
    with open(f"{scratch}/states.csv", "w", encoding="utf-8") as file:
        file.write("Code,State\r\n")
    found = land_files(spark, {"state_codes": f"{scratch}/states.csv"}, f"{scratch}/landed").collect()
    assert sorted((r.column_name, r.n_rows, r.total, r.n_characters) for r in found) == [("code", 0, 0.0, None), ("state", 0, None, 0)]


def test_counts_of_all_landed_tables_are_summed_together(spark, scratch):
    """Tables that share column names and values keep their own counts, though their counts are summed in one step."""
    for name, lines in {"modes": "ModeCode,Description\n1,a\n1,a\n,b", "sctg": "SCTG,Description\n1,a"}.items():
        with open(f"{scratch}/{name}.csv", "w", encoding="utf-8") as file:
            file.write(lines)
    found = land_files(spark, {"mode_codes": f"{scratch}/modes.csv", "commodity_codes": f"{scratch}/sctg.csv"}, f"{scratch}/landed")
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 2 and plan.count("Exchange hashpartitioning") == 3
    counts = {(r.table_name, r.column_name): (r.n_rows, r.n_filled, r.n_distinct, r.total, r.n_characters) for r in found.collect()}
    assert counts == {
        ("mode_codes", "mode_code"): (3, 2, 1, 2.0, None), ("mode_codes", "description"): (3, 3, 2, None, 3),
        ("commodity_codes", "sctg"): (1, 1, 1, 1.0, None), ("commodity_codes", "description"): (1, 1, 1, None, 1),
    }
