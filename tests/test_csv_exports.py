"""CSV files cut into many splits, against Python's own CSV reader."""

import csv
import io
import os
import random

import pytest

from quire.session import configure
from quire.sources.exports import read_csv_export


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_records_are_the_same_however_the_file_is_split(spark, scratch_dir, line_end):
    configure(spark)
    rng = random.Random(2)
    # Made-up fields with everything that makes a CSV file hard to split.
    fields = ["", "plain", " padded ", 'a "quoted" word', "two\nlines", "\n\n\n", ",", '"', "long " * 40 + "\n" + '"' * 9, "é漢🙂", "7000000001.0"]
    rows = [[str(i), rng.choice(fields), rng.choice(fields)] for i in range(400)]
    # One field reaches over several splits.
    rows[100][1] = 'line "x"\n' * 2000
    paths = []
    for part, some in enumerate((rows[:250], rows[250:])):
        text = io.StringIO()
        csv.writer(text, lineterminator=line_end).writerows([["id", "a", "b"], *some])
        paths.append(os.path.join(scratch_dir, f"part-{part}.csv"))
        with open(paths[-1], "w", encoding="utf-8", newline="") as file:
            file.write(text.getvalue())
    expected = [(int(i), a or None, b or None, at) for at, (i, a, b) in enumerate(rows)]
    for split_bytes in (1 << 27, 4000):
        spark.conf.set("spark.sql.files.maxPartitionBytes", str(split_bytes))
        try:
            found = read_csv_export(spark, scratch_dir)
            assert sorted(map(tuple, found.collect())) == expected
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert found.dtypes == [("id", "bigint"), ("a", "string"), ("b", "string"), ("file_row", "bigint")]


@pytest.mark.parametrize("text", ['id,name\n1,"never closed\n', "", "id,name\nx1,a\n"])
def test_broken_files_fail(spark, scratch_dir, text):
    configure(spark)
    path = os.path.join(scratch_dir, "broken.csv")
    with open(path, "w", encoding="utf-8") as file:
        file.write(text)
    with pytest.raises(Exception):
        read_csv_export(spark, path).collect()
