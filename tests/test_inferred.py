from starloom.functions.text import fold_case_trailing
from starloom.plans.date_order import read_dates_by_file
from starloom.plans.rental_files import stage_untyped_files


def test_types_follow_all_cells_and_their_order_does_not_matter(spark, workdir):
    columns = {
        "whole": (["1", "-7", "+0", "9223372036854775807", "N/A"], "bigint", 1),
        "wide": (["1", "9223372036854775808", "2", "3", "4"], "double", 0),
        "number": (["1", "2.5", "-1e3", ".5", "null"], "double", 1),
        "none": (["", "NA", "nan", "NULL", "None"], "double", 5),
        "money": (["$85.00", "1", "2", "3", ""], "string", 1),
        "spaced": ([" 7", "1", "2", "3", "4"], "string", 0),
        "broken": (["7\n", "1", "2", "3", "4"], "string", 0),
        "word": (["Infinity", "1", "2", "3", "4"], "string", 0),
    }
    rows = list(zip(*(cells for cells, _, _ in columns.values()), strict=True))
    expected = {("t", name, kind, missing) for name, (_, kind, missing) in columns.items()}
    for order in (rows, rows[::-1]):
        path = f"{workdir}/{order is rows}"
        spark.createDataFrame(order, list(columns)).repartition(3).write.options(header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path)
        report = stage_untyped_files(spark, {"t": path}, f"{workdir}/staged")
        assert set(map(tuple, report.collect())) == expected
        staged = spark.read.parquet(f"{workdir}/staged/t")
        assert {name: kind for name, kind in staged.dtypes} == {name: kind for name, (_, kind, _) in columns.items()}
        assert sorted(r.whole or 0 for r in staged.collect()) == [-7, 0, 0, 1, 2**63 - 1]


def test_files_without_evidence_stay_undecided(spark):
    texts = {"day": ["13.01.2021", "02.03.2021", "x", None], "month": ["01.13.2021", "02.03.2021"], "open": ["02.03.2021"], "both": ["13.01.2021", "01.13.2021"], None: ["31.01.2021"]}
    lines = spark.createDataFrame([(file, text) for file, held in texts.items() for text in held], "file string, text string")
    found = {(r.file, r.text): (r.date_order, str(r.d_reg)) for r in read_dates_by_file(lines, ["file"], "text").collect()}
    assert found == {
        ("day", "13.01.2021"): ("day_first", "2021-01-13"),
        ("day", "02.03.2021"): ("day_first", "2021-03-02"),
        ("day", "x"): ("day_first", "None"),
        ("day", None): ("day_first", "None"),
        ("month", "01.13.2021"): ("month_first", "2021-01-13"),
        ("month", "02.03.2021"): ("month_first", "2021-02-03"),
        ("open", "02.03.2021"): ("undecided", "None"),
        ("both", "13.01.2021"): ("undecided", "None"),
        ("both", "01.13.2021"): ("undecided", "None"),
        (None, "31.01.2021"): ("day_first", "2021-01-31"),
    }


def test_folding_goes_beyond_lower_case(spark):
    pairs = [("ΟΔΟΣ", "οδοσ "), ("µ", "μ"), ("ẞ", "ß"), ("Ab", "aB  "), ("ſ", "S"), ("Ы", "ы")]
    rows = spark.createDataFrame(pairs, "a string, b string").select(fold_case_trailing("a") == fold_case_trailing("b"), fold_case_trailing("a") == " a")
    assert {tuple(r) for r in rows.collect()} == {(True, False)}
