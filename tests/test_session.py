from batchcraft.session import new_table_name, new_work_path, work_root


def test_work_paths_live_under_the_configured_folder(spark):
    conf = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    root = work_root(spark)
    if conf:
        assert root == conf.rstrip("/")
    a, b = new_work_path(spark, "job"), new_work_path(spark, "job")
    assert a != b and a.startswith(root) and b.startswith(root)
    assert new_table_name("t") != new_table_name("t")
