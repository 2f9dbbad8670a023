"""Small test corpora. All texts, including the corrupted ones, are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "row key digest content found score lang_pred kept keep_id class_id component block ids word codes "
    "sentences licence fingerprint piece length offset sequence_id shard count _key _salt"
).split()

_SYLLABLES = {
    "en": "th er on an re he in ed nd ha at en es of or nt ea ti to it st ing ly wh".split(),
    "de": "sch ein ung keit ü ö ä ch ver ge be zu tz pf ie au lich ß".split(),
    "ru": "ст но то на ен ов ни ра во ко ый ся".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "a",
    "?!",
    "12 345,6 ²½",
    "It's they'll 'tis x''s I'M ... don't!'s",
    "two  spaces   three\n\n\tindent \n trailing  ",
    "no break   em  space  line\u0085 next　 wide   x",
    "control\x00 \x1c \x1f\x0b\x0c\r\n bytes\x7f",
    "Café café J̌ İstanbul ΟΔΟΣ ǅ Straße ÀÉÎ, é; ª µ",
    "日本語のテキスト、句読点。 한국어 한",
    "😀👍🏽 emoji🙂tail \U00020000",
    "<|endoftext|> in <|startoftext|>text <|ENDOFTEXT|>",
    "a" * 5000 + " " * 300 + "=" * 999,
]


def generate_text(seed, num_words, lang="en", line_words=12):
    """Generate synthetic sentences, one per line."""
    rng = random.Random(f"{lang} {seed}")
    words = [
        "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[i : i + line_words]).capitalize() + "."
        for i in range(0, num_words, line_words)
    )


def replace_random_words(text, seed, num_edits):
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def make_edge_case_rows():
    """Return ``(doc_id, text, lang, source)`` rows with edge-case and very long texts, nulls in every column and duplicates."""
    rows = [(doc_id, text, "en", "web") for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (100 + n, generate_text(n, 20 + 9 * n, lang), lang, "books")
        for n, lang in enumerate(["en", "de", "ru"] * 4)
    ]
    rows += [
        (200, generate_text(200, 30_000), "en", "web"),
        (None, generate_text(201, 30), None, None),
        (-(2**63), "x y", None, "web"),
    ]
    return [
        *rows,
        (None, None, None, None),
        (100, generate_text(202, 25), "en", None),
        rows[17],
        rows[17],
    ]


def documents(spark, rows, num_partitions=3):
    """Create a documents DataFrame with an extra column for each name in CONFLICTING_COLUMN_NAMES."""
    return spark.createDataFrame(_to_arrow_table(rows)).repartition(num_partitions)


def write_documents(data_dir, rows):
    """Write the rows to ``documents.parquet`` in ``data_dir`` and return the directory path."""
    pq.write_table(_to_arrow_table(rows), data_dir / "documents.parquet")
    return str(data_dir)


def to_sorted_tuples(rows):
    """Return the rows as a sorted list of tuples for order-independent comparison."""
    return sorted(map(tuple, rows), key=repr)


def _to_arrow_table(rows):
    table = pa.Table.from_pylist(
        [dict(zip(SCHEMA.names, row, strict=False)) for row in rows], SCHEMA
    )
    for name in CONFLICTING_COLUMN_NAMES:
        table = table.append_column(name, pa.repeat(f"extra {name}", len(rows)))
    return table
