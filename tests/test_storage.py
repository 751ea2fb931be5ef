"""Versions are published only after they are written, and the latest one is read back."""

from seedbank import storage


def test_latest_published_version(spark):
    source = "some/source/folder"
    assert storage.latest(spark, "example", source) is None
    first_version, first = storage.new_version_path(spark, "example", source)
    storage.write_table(spark.range(3), f"{first}/t")
    storage.publish(spark, "example", source, first_version, first)
    second_version, second = storage.new_version_path(spark, "example", source)
    storage.write_table(spark.range(5), f"{second}/t")
    assert storage.latest(spark, "example", source) == first
    storage.publish(spark, "example", source, second_version, second)
    assert storage.latest(spark, "example", source) == second
    storage._PUBLISHED.clear()  # as in another process
    assert storage.latest(spark, "example", source) == second
    assert spark.read.parquet(f"{storage.latest(spark, 'example', source)}/t").count() == 5
    assert storage.latest(spark, "example", "another/folder") is None
    assert storage.versions(spark, "example", source) == [first, second]
