"""Session settings and working-folder paths."""

from tidewater import session


def test_configure_pins_utc(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    session.configure(spark)
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"


def test_work_paths_sit_below_the_shared_folder(spark):
    root = spark.conf.get("spark.checkpoint.dir").rstrip("/")
    assert session.checkpoint_root(spark) == root
    path = session.work_path(spark, "a", "b")
    assert path == f"{root}/tidewater/a/b"
    assert session.work_path(spark, "x", fresh=True) != session.work_path(spark, "x", fresh=True)
