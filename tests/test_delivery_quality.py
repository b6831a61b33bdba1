from collections import Counter

from pyspark.sql import functions as F

from starloom.plans.delivery_quality import LOG, check_deliveries
from starloom.plans.registry import REGISTRY_COLUMNS, REGISTRY_LENGTHS, clean_registry_cells, unreadable_cells
from starloom.plans.registry_loads import read_registry_archives


def full_check(spark, tables, archives):
    """Counts over all lines at once, in a plain loop."""
    lines = read_registry_archives(spark, tables).withColumnsRenamed({"path": "src_file", "line": "src_line"}).cache()
    bad = Counter((r.src_file, "unreadable", r.column_name) for r in unreadable_cells(lines).collect())
    for r in clean_registry_cells(lines).collect():
        bad.update((r.src_file, "too_long", c) for c, n in REGISTRY_LENGTHS.items() if len(r[c] or "") > n)
    seen, held = set(), {}
    for r in lines.select("src_file", *REGISTRY_COLUMNS).collect():
        held.setdefault(r.src_file, []).append(tuple(r)[1:])
    order = [r.path for r in sorted(archives.select("path", "modification_time").collect(), key=lambda r: (r.modification_time, r.path))]
    so_far, report = Counter(), set()
    for path in order:
        for line in held.get(path, []):
            bad[path, "repeated", ""] += line in seen
            seen.add(line)
        for (_, rule, column), n in [item for item in bad.items() if item[0][0] == path and item[1]]:
            so_far[rule, column] += n
            report.add((path, rule, column, n, so_far[rule, column]))
    return report


def test_loads_add_up_to_a_full_check(spark, small_tables, workdir):
    archives = spark.read.parquet(f"{small_tables}/registry_archives.parquet")
    expected = full_check(spark, small_tables, archives)
    middle = sorted(r.modification_time for r in archives.select("modification_time").collect())[archives.count() // 2]
    assert check_deliveries(archives.limit(0), workdir).count() == 0
    check_deliveries(archives.where(F.col("modification_time") < middle), workdir)
    found = check_deliveries(archives, workdir)
    assert set(map(tuple, found.collect())) == expected and found.count() == len(expected)
    assert set(map(tuple, check_deliveries(archives, workdir).collect())) == expected
    assert spark.read.parquet(f"{workdir}/{LOG}").count() == archives.count()
