"""Quoted review files with broken rows, made up for the test."""

from tessera.sources.delimited import REVIEW_COLUMNS, parse_review_csv, read_csv_quoted


def test_rows_with_missing_or_extra_fields_are_rejected(spark, tmp_path):
    (tmp_path / "reviews.csv").write_text(
        'review_id,name,review,rating\n1,"Cup","He said ""hi""\nand left",5\n2,"Cup"\n3,"Cup","x",4,"more"\n'
        '4,"Cup",,\n5,"Cup","","bad"\n')
    parsed = parse_review_csv(read_csv_quoted(spark, str(tmp_path), REVIEW_COLUMNS))
    assert sorted(tuple(r) for r in parsed.rows.collect()) == [(1, "Cup", 'He said "hi"\nand left', 5), (4, "Cup", None, None)]
    rejects = {r["review_id"]: r["_malformed"] for r in parsed.rejects.collect()}
    assert set(rejects) == {"2", "3", "5"} and "more" in rejects["3"]
