"""Tests for reading a single large free-text CSV file in parallel."""

from shelfspark.sources.tables import Tables


def test_csv_without_multiline_fields_is_split_and_preserves_row_order(
    spark, settings, tmp_path
):
    settings({"spark.sql.files.maxPartitionBytes": "4096"})
    boxes = [f'report,10,{n},"word, {n}",1,2,3,4' for n in range(1000)]
    (tmp_path / "word_boxes.csv").write_text(
        "\n".join(["doc_id,page,word_no,text,x0,x1,top,bottom", *boxes])
    )
    (tmp_path / "upc_catalog.csv").write_text(
        "\n".join(["upc,descrip", *(f"{n},item {n}" for n in range(1000))])
    )

    unsplit, split = (
        Tables(spark, str(tmp_path), csv_line_breaks=multiline)
        for multiline in (True, False)
    )
    assert (
        unsplit.word_boxes.rdd.getNumPartitions()
        == 1
        < split.word_boxes.rdd.getNumPartitions()
    )
    assert sorted(split.word_boxes.collect()) == sorted(unsplit.word_boxes.collect())
    assert (
        split.upc_catalog.orderBy("line_no").collect()
        == unsplit.upc_catalog.orderBy("line_no").collect()
    )
