from medialoom.session import ensure_checkpoint_dir


def test_the_checkpoint_folder_stays_the_same(spark):
    first = ensure_checkpoint_dir(spark)
    assert [ensure_checkpoint_dir(spark) for _ in range(3)] == [first] * 3
    assert spark.sparkContext.getCheckpointDir() == first
