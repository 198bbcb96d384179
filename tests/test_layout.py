"""Test table extraction from small pages of synthetic word boxes."""

import math

from shelfspark.jobs.catalog import write_report
from shelfspark.operators import layout
from shelfspark.sources.csv_files import read_csv_text
from shelfspark.sources.schemas import WORD_BOXES
from shelfspark.sources.storage import create_small_dataframe
from tests.helpers import rows

HEADER_LINE = {
    0: "BRAND",
    30: "Name",
    100: "Description",
    300: "TAR",
    400: "Nic",
    500: "CO",
}
VARIETY_LINE = {
    0: "Best",
    100: "Buy*",
    130: "100",
    160: "HP",
    300: "<0.5",
    400: "1.1",
    500: "NA",
}
CELLS_SCHEMA = "doc_id string, page int, line_key bigint, brand string, description string, tar string, nic string, co string"


def make_word_boxes(spark, pages: dict[int, dict[float, dict[float, str]]]):
    """Build a DataFrame of word boxes from a ``{page: {top_edge: {left_edge: text}}}`` mapping."""
    words = [
        (page, top, x, word)
        for page, lines in pages.items()
        for top, line in lines.items()
        for x, word in line.items()
    ]
    boxes = [
        ("doc", page, -i, word, x, x + 20, top, top + 10)
        for i, (page, top, x, word) in enumerate(words)
    ]
    return create_small_dataframe(spark, boxes, WORD_BOXES.ddl)


def lines(spark, *cells: tuple[str, ...]):
    return create_small_dataframe(
        spark, [("doc", 10, i, *line) for i, line in enumerate(cells)], CELLS_SCHEMA
    )


def test_header_detection_requires_page_in_range_and_valid_header(spark):
    pages = {
        9: {60: HEADER_LINE},
        10: {60: HEADER_LINE},
        11: {30: {0: "Tar", 50: "ratings"}, 60: HEADER_LINE},
        12: {60: {**HEADER_LINE, 300: "Nic", 400: "Tar"}},
        13: {60: {**HEADER_LINE, 500: " "}},
    }
    assert rows(
        layout.detect_page_headers(
            layout.filter_valid_words(make_word_boxes(spark, pages))
        )
    ) == [("doc", 10, 50, 200, 350, 450, 70)]


def test_assigns_words_to_cells_by_position_and_drops_invalid_words(spark):
    page = {
        60: HEADER_LINE,
        80: {**VARIETY_LINE, 180: None, math.nan: "lost"},
        81: {100: "footnote"},
    }
    words = layout.filter_valid_words(make_word_boxes(spark, {10: page}))
    assert rows(
        layout.build_line_cells(words, layout.detect_page_headers(words)),
        "line_key",
        *layout.CELL_COLUMNS,
    ) == [
        (425, "Best", "Buy* 100 HP", "<0.5", "1.1", "NA"),
        (430, "", "footnote", "", "", ""),
    ]


def test_recovers_misaligned_lines_from_last_three_numbers(spark):
    cells = lines(
        spark,
        ("Acme Gold", "King", "1", "na", "<3"),
        ("Acme", "100 F", "5", ".4", "6"),
        ("Acme Gold", "King 7", "", "8", "9 note"),
        ("", "1", "2 3", "", ""),
        ("Page", "3 of", "4", "", ""),
    )
    assert rows(
        layout.extract_measurement_rows(cells),
        "line_key",
        *layout.CELL_COLUMNS,
        "salvaged",
    ) == [
        (0, "Acme Gold", "King", "1", "na", "<3", False),
        (1, "Acme", "", "100", "5", "6", True),
        (2, "Acme", "Gold King", "7", "8", "9", True),
        (3, "", "", "1", "2", "3", True),
    ]


def test_repair_brands_moves_description_tokens_to_brand_until_stop_word(spark):
    texts = [
        ("Best", "Buy* 100 F"),
        ("A &", "& B (king) F"),
        ("Acme", "100s F"),
        ("", "Acme Gold"),
        ("", ""),
        ("BRAND", "Name"),
    ]
    repaired = layout.repair_brands(
        lines(spark, *[(*pair, "1", "2", "3") for pair in texts])
    )
    assert rows(
        repaired, "line_key", "brand_name", "description", "manufacturer_tested"
    ) == [
        (0, "Best Buy", "100 F", 1),
        (1, "A & & B", "(king) F", 0),
        (2, "Acme 100s", "F", 0),
        (3, "Acme Gold", "", 0),
    ]


def test_write_report_applies_parameters_and_overwrites_output(spark, tmp_path, caplog):
    caplog.set_level("INFO", "shelfspark")
    words = make_word_boxes(
        spark,
        {
            2: {60: HEADER_LINE, 80: VARIETY_LINE},
            10: {60: HEADER_LINE, 80: VARIETY_LINE, 95: VARIETY_LINE},
        },
    )
    report = write_report(words, str(tmp_path))
    expected = [("100", 1, "<", 0.5, None, 1)] * 2
    assert (
        rows(report, "size", "hp", "tar_op", "tar_value", "co_value", "value_brand")
        == expected
    )

    write_report(words, str(tmp_path), pages=(1, 5), value_brands=[])
    assert rows(
        read_csv_text(spark, f"{tmp_path}/report_csv"), "page", "co", "value_brand"
    ) == [("2", "NA", "0")]
    assert "wrote 1 tested varieties" in caplog.text
