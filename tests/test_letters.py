"""The disclosure report against SQL and on made-up letters."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from compare import assert_same_rows
from paddock.plans.letter_jobs import TERM_DISCLOSURE_SQL, term_disclosure_report


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_report_equals_sql(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    assert assert_same_rows(term_disclosure_report(spark, folder), folder, TERM_DISCLOSURE_SQL) > 0


def test_marks_case_and_repeats_do_not_matter(spark, tmp_path):
    # Made-up letters and addresses.
    texts = ["Zora writes: <ann@a.example>.", "ZORA zora, (Ann@A.example)!", "hello there", "hello bob@b.example", None, "hello"]
    rows = pa.table({"LetterID": [*range(6), 0], "Text": [*texts, texts[0]]})
    pq.write_table(rows, tmp_path / "owner_letters.parquet")
    got = [tuple(r) for r in term_disclosure_report(spark, str(tmp_path)).collect()]
    assert got == [("ann@a.example", "zora", 2, 1.0)]
