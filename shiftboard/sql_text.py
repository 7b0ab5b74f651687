"""SQL statements kept beside the jobs as an independent statement of their results.

The ``.sql`` files are written for DuckDB over the raw tables registered as
views under their own names.  ``{ws}`` stands for the set of Unicode white-space
characters that key clean-up strips and ``{repair:col}`` for the encoding
repair of ``col``; ``{feed:name}`` includes the statement of another file as
a subquery.  All are expanded here.
"""

from __future__ import annotations

from pathlib import Path

from shiftboard.functions.text import WHITESPACE

WS_SQL = "(" + " || ".join(f"chr({ord(ch)})" for ch in WHITESPACE) + ")"


# Latin-1 bytes of a text read back as UTF-8, when every character is at most
# U+00FF and the bytes are valid UTF-8; otherwise the text itself.
REPAIR_SQL = ("coalesce(CASE WHEN list_bool_and(list_transform(string_split({x}, ''), lambda c: unicode(c) <= 255)) "
              "THEN try(decode(from_hex(array_to_string(list_transform(string_split({x}, ''), "
              "lambda c: printf('%02x', unicode(c))), '')))) END, {x})")


def norm_sql(expr: str) -> str:
    return f"trim(lower({expr}), {WS_SQL})"


def load_sql(module_file: str, name: str) -> str:
    """The SQL file ``name.sql`` beside ``module_file``, with ``{ws}`` expanded."""
    folder = Path(module_file).parent
    text = (folder / f"{name}.sql").read_text(encoding="utf-8")
    while "{feed:" in text:
        start = text.index("{feed:")
        end = text.index("}", start)
        inner = (folder / f"{text[start + 6:end]}.sql").read_text(encoding="utf-8")
        inner = "\n".join(line for line in inner.splitlines() if not line.startswith("--"))
        text = text[:start] + "(" + inner + ")" + text[end + 1:]
    text = text.replace("{ws}", WS_SQL)
    while "{repair:" in text:
        start = text.index("{repair:")
        end = text.index("}", start)
        text = text[:start] + REPAIR_SQL.replace("{x}", text[start + 8:end]) + text[end + 1:]
    return text
