"""JSON documents: stored, empty-key and inferred schemas, Avro round trips and files."""

import json

from streamtables.functions import avro


def test_avro_files_go_to_new_time_named_folders(spark, tmp_path):
    import re
    import time

    import pytest

    from streamtables.sources.avro_files import read_avro, timed_folder, write_avro
    name = timed_folder("episodes_", 1_700_000_000.123)
    assert re.fullmatch(r"episodes_\d{17}", name)
    assert name[len("episodes_"):][:14] == time.strftime("%Y%m%d%H%M%S",
                                                         time.localtime(1_700_000_000))
    assert name.endswith("123")
    df = spark.createDataFrame([(1, "a", None, 6)], "episode_id long, title string, "
                                                    "air_date string, doctor int")
    out = str(tmp_path / "out")
    write_avro(df, out)
    assert read_avro(spark, out).collect() == df.collect()
    with pytest.raises(Exception):
        write_avro(df, out)
