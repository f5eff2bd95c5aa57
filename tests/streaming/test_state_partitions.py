from pathlib import Path

from shadowsift.queries import streams, streams_sql
from tests.support import assert_matches_sql


def test_state_partitions_scale_with_table_size(spark, odd_folder, output, monkeypatch):
    n_partitions = spark.sparkContext.defaultParallelism + 3
    monkeypatch.setattr(streams, "table_bytes", lambda *_: n_partitions * (16 << 20))
    assert_matches_sql(
        streams.stream_column_moments(spark, odd_folder, output),
        streams_sql.DAILY_MOMENTS,
        odd_folder,
    )
    assert len(list(Path(output).glob("checkpoint/state/0/[0-9]*"))) == n_partitions
