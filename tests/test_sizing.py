import os

from seasonbook.sizing import MIB, input_bytes, recommended_settings


def test_partitions_follow_input_size():
    small = recommended_settings(10 * MIB, total_cores=8)
    assert small["spark.sql.shuffle.partitions"] == "8"
    large = recommended_settings(100 * 1024**4, total_cores=8000)
    assert int(large["spark.sql.shuffle.partitions"]) == 32_000
    assert large["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_input_bytes_reads_metadata(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    expected = sum(
        os.path.getsize(os.path.join(folder, f"{name}.parquet")) for name in ("teams", "salaries")
    )
    assert input_bytes(spark, folder, ["teams", "salaries"]) == expected
