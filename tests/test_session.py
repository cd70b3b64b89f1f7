from deskpulse import session
from deskpulse.session import SHUFFLE_PARTITIONS, configure_shuffle_partitions


def get_configured_partitions(
    spark, input_paths: list[str], chosen: int | None = None
) -> int:
    isolated_session = spark.newSession()
    if chosen:
        isolated_session.conf.set(SHUFFLE_PARTITIONS, chosen)
    else:
        isolated_session.conf.unset(SHUFFLE_PARTITIONS)
    configure_shuffle_partitions(isolated_session, input_paths)
    return int(isolated_session.conf.get(SHUFFLE_PARTITIONS))


def test_shuffle_partitions_scale_with_input_size_unless_set_explicitly(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(session, "_INPUT_BYTES_PER_PARTITION", 10)
    for name in ("a.csv", "b.csv"):
        (tmp_path / name).write_text("x" * 4999)
    assert get_configured_partitions(spark, [str(tmp_path)]) == 1000
    assert get_configured_partitions(spark, [str(tmp_path)], chosen=3) == 3


def test_small_input_uses_default_parallelism(spark, tmp_path):
    assert (
        get_configured_partitions(spark, [f"{tmp_path}/missing"])
        == spark.sparkContext.defaultParallelism
    )
