import pyarrow as pa

from shiftboard.llm.arrow_text import text_slices


def test_slices_hold_all_rows_and_part_only_between_texts():
    texts = pa.array(["aa", None, "", "b" * 50, "ccc", "dd", None])
    for rows in (texts, texts.slice(1, 5), texts.slice(0, 0)):
        parts = [x.to_pylist() for x in text_slices(rows, rows, 5)]
        assert sum(parts, []) == rows.to_pylist()
        assert all(len(x) == 1 or sum(len(y or "") for y in x) <= 5 for x in parts)
