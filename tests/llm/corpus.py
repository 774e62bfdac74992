"""A small test corpus with edge cases. All of its text is synthetic."""

import random
import re
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa

SYLLABLES = {
    "en": "th he in er an re on ing wh ly".split(),
    "de": "sch ei ung ich ü ä keit ge zu pf".split(),
    "ru": "ст но то на ен ов ни ра во ко".split(),
}
DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = "kept score size key row place copies turn label position component tile found".split()

_ASCII_LOWERCASE_TABLE = str.maketrans(ascii_uppercase, ascii_lowercase)


def lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWERCASE_TABLE)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(rng: random.Random, num_words: int, lang: str = "en") -> str:
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(num_words)
    )
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ".\n"]) for word in words
    ).strip()


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = split_words(text)
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def make_edge_case_documents() -> list[dict]:
    """Generate regular documents, exact and near duplicates, and edge cases.

    Sources are skewed: about a third of the documents share one source.
    """
    rng = random.Random(5)
    languages = [rng.choice(list(SYLLABLES)) for _ in range(120)]
    texts = [
        (generate_text(rng, rng.randint(3, 160), lang), lang) for lang in languages
    ]
    duplicate_text = generate_text(rng, 100)
    texts += [(duplicate_text, "en")] * 6 + [(duplicate_text.upper(), "en")]
    texts += [
        (apply_random_edits(rng, duplicate_text, rng.randint(1, 4)), "en")
        for _ in range(40)
    ]
    edge_cases = [None, None, "", " \t\r\n\v\f", "one", "ONE", "two words", "12 34 !?"]
    edge_cases += ["É é\xa0É\u2003ß \x00 \x1c 😀", "x\n\nx\n \n \nx\r\nx"]
    edge_cases += ["<|endoftext|> #*$%&|<>", "a a " * 60]
    texts += [(text, None) for text in edge_cases]
    texts += [(generate_text(rng, 100_000), "en"), ("z" * 70_000, None)]
    sources = ["hot"] * 4 + ["a", "B", "é", "😀", "\uffff", "", None, "rare"]
    return [
        {
            "doc_id": 7 * i - 300,
            "text": text,
            "lang": lang,
            "source": rng.choice(sources),
        }
        for i, (text, lang) in enumerate(rng.sample(texts, len(texts)))
    ]


def add_conflicting_columns(table: pa.Table) -> pa.Table:
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.array(["clash"] * len(table), pa.string()))
    return table


def collect_by_key(df, key: str = "doc_id") -> dict:
    """Collect a DataFrame's rows as dictionaries indexed by ``key``, which must be unique."""
    records = df.toArrow().to_pylist()
    records_by_key = {record[key]: record for record in records}
    assert len(records_by_key) == len(records)
    return records_by_key
