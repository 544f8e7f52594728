"""Session helpers: run folders under the checkpoint root."""

from streamtables.session import checkpoint_root, run_folder, unique_name


def test_run_folders_are_fresh_and_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    first, second = run_folder(spark, "job"), run_folder(spark, "job")
    assert first != second
    assert first.startswith(root + "/job-") and second.startswith(root + "/job-")
    assert unique_name("t") != unique_name("t") and unique_name("t").startswith("t_")
