"""A snapshot counts only once its log row and its rows are both there."""

from landing import LandingBuilder, alert, ts
from railpulse.streaming.alerts import stream_alert_snapshots


def test_incomplete_pull_closes_nothing(spark, tmp_path):
    b = LandingBuilder()
    first = b.alert_pull(ts("2024-03-12 10:00"), [alert("X", ["Red"], "2024-03-01T00:00:00Z")])
    empty = b.alert_pull(ts("2024-03-12 11:00"), [])
    landing = b.write(spark, str(tmp_path / "landing"))
    log = spark.read.parquet(f"{landing}/feed_pulls.parquet")
    folders = [str(tmp_path / name) for name in ("log", "landed", "rows", "store", "checkpoint")]

    def land(pull_id, rows):
        spark.createDataFrame([(pull_id, rows)], "pull_id long, landed_rows long").write.mode("append").parquet(folders[1])

    def open_alerts():
        return stream_alert_snapshots(spark, folders[0], folders[1], f"{landing}/alert_snapshots.parquet", *folders[3:]).where(
            "alert_end_ts IS NULL"
        ).count()

    log.write.parquet(folders[0])
    land(first, 1)
    assert open_alerts() == 1  # the second pull is logged, but its rows may still be on their way
    land(empty, 0)
    assert open_alerts() == 0  # now it is known to be whole, and empty
