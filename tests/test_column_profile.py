"""Tests that column profiling stays exact when split across size-limited partitions and batches."""

import re

from sidewatch.analyses import quality
from tests.builders import create_df, report


def test_partition_count_scales_with_table_size(spark, monkeypatch, configure, capsys):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    monkeypatch.setattr(quality, "_COUNTED_BYTES", 2000)
    ids = [f"R{i}" for i in range(200)] + [" é🌿 many", None] * 50
    reports_df = create_df(
        spark, [report(report_id=report_id, country=None) for report_id in ids]
    )
    profile_df = quality.profile_columns({"reports": reports_df}, rows_per_task=25)
    stats_by_column = {row.column_name: row[2:] for row in profile_df.collect()}
    assert stats_by_column["report_id"] == (300, 50, 50, 201, 8, " é🌿 many", 50)
    assert stats_by_column["country"] == (300, 300, 0, 0, None, None, None)
    profile_df.explain()
    assert re.search(r"hashpartitioning\(.*value#\d+, 12\)", capsys.readouterr().out)
