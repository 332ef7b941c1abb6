from hotboard.lineage import checkpoint_dir, cut_lineage, new_run_dir, released, reuse


def test_released_frees_only_what_its_block_persisted(spark):
    with released():
        outer = reuse(spark.range(10))
        with released():
            inner = reuse(spark.range(20))
            assert inner.is_cached
        assert not inner.is_cached
        assert outer.is_cached and outer.count() == 10
    assert not outer.is_cached


def test_outside_a_block_nothing_stays_persisted(spark):
    kept = reuse(spark.range(10))
    assert kept.count() == 10 and not kept.is_cached


def test_cut_lineage_checkpoints_into_the_session_folder(spark):
    assert checkpoint_dir(spark)
    df = cut_lineage(spark.range(5).repartition(2))
    assert df.count() == 5
    assert not df.is_cached


def test_run_folders_are_fresh_and_under_the_checkpoint_folder(spark):
    a, b = new_run_dir(spark, "x"), new_run_dir(spark, "x")
    assert a != b
    assert a.startswith(checkpoint_dir(spark).rstrip("/"))


def test_small_reused_tables_are_read_as_one_partition(spark):
    with released():
        ids = spark.range(40).groupBy("id").count()
        assert reuse(ids, gather_below=41).rdd.getNumPartitions() == 1
        assert reuse(ids, gather_below=40).rdd.getNumPartitions() > 1
