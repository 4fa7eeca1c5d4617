"""Language identification by compression.

Each language has a zstandard dictionary of raw text. A text is compressed once with each
of them; the language whose dictionary makes it smallest wins. Texts and dictionaries are
reduced to lower-case letters and spaces. The compressor works on pieces of a kilobyte, so
that in long texts, too, matches come from the dictionary and not from the text itself; a
text's size is the sum over all of its pieces.

Defined cases: a text that is NULL, empty or has no letter is ``und`` with score 0; equal
sizes go to the language that sorts first; without any labelled text everything is ``und``.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sirenworks.llm.texts import with_fields

UNDETERMINED = "und"
# Raw text in each language's dictionary, and how many texts it is gathered from.
DICTIONARY_BYTES = 32 * 1024
SAMPLE_TEXTS = 400
PIECE_BYTES = 1024
LEVEL = 6
# Texts of fewer bytes are searched for shorter matches, at a level too slow for long ones.
SHORT_BYTES, SHORT_LEVEL = 256, 12
# Relative difference of the two smallest sizes below which a text is rejected.
NARROW_MARGIN = 0.002

NOT_LETTERS = re.compile(r"[\W\d_]+")


def letters(text: str) -> str:
    """The text's words in lower case, without digits and signs."""
    return NOT_LETTERS.sub(" ", text.lower())


def language_dictionaries(
    labelled: DataFrame, sample_texts: int = SAMPLE_TEXTS, size: int = DICTIONARY_BYTES
) -> dict[str, bytes]:
    """Raw dictionary content for each value of ``lang``, from (text, lang) rows.

    About ``sample_texts`` texts of each language are chosen by the hash of their text, so
    a copied text counts once. Each gives an equal share of the dictionary.
    """
    labelled = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("lang", "text")
    share = max(64, size // sample_texts)
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / float(1 << 20)
    counts = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    wanted = F.lit(0.0)
    for lang, n in counts.items():
        wanted = F.when(F.col("lang") == lang, F.lit(sample_texts / n)).otherwise(wanted)
    # Of each chosen text, a window at a hashed place goes into the dictionary.
    start = F.pmod(F.xxhash64("text", F.lit(1)), F.greatest(F.length("text") - share, F.lit(1))).cast("int") + 1
    chosen = labelled.where(place < wanted).select("lang", F.substring("text", start, F.lit(share)).alias("part"))
    parts: dict[str, set[str]] = {lang: set() for lang in counts}
    for row in chosen.collect():
        parts[row.lang].add(letters(row.part))
    return {lang: " ".join(sorted(found)).encode("utf-8", "replace")[-size:] for lang, found in parts.items() if found}


def identify_language(docs: DataFrame, dictionaries: dict[str, bytes], text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``accepted`` to the rows of ``docs``.

    ``score`` is 0 for equal sizes and nears 1 as the winner saves more bytes over the
    runner-up. ``accepted`` is false for undetermined texts and for narrow margins.
    Columns of ``docs`` with these names are replaced.
    """
    languages = sorted(dictionaries)

    def compressors(level: int) -> list[Callable[[bytes], bytes]]:
        made = []
        for lang in languages:
            content = zstandard.ZstdCompressionDict(dictionaries[lang], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            content.precompute_compress(level=level)
            made.append(zstandard.ZstdCompressor(level=level, dict_data=content, write_content_size=False).compress)
        return made

    def predict(
        value: str | None, usual: list[Callable[[bytes], bytes]], thorough: list[Callable[[bytes], bytes]]
    ) -> tuple[str, float, bool]:
        if not languages or not value or not any(map(str.isalpha, value)):
            return UNDETERMINED, 0.0, False
        raw = letters(value).encode("utf-8", "replace")
        pieces = [raw[i : i + PIECE_BYTES] for i in range(0, len(raw), PIECE_BYTES)]
        sizes = [sum(map(len, map(c, pieces))) for c in (usual if len(raw) >= SHORT_BYTES else thorough)]
        least, second = sorted([*sizes, 2 * max(sizes)])[:2]
        saved = second - least
        return languages[sizes.index(least)], saved / (saved + 8), saved >= NARROW_MARGIN * second

    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        usual, thorough = compressors(LEVEL), compressors(SHORT_LEVEL)
        for column in columns:
            found = [predict(value.as_py(), usual, thorough) for value in column]
            names, scores, accepted = zip(*found, strict=True) if found else ((), (), ())
            yield pa.StructArray.from_arrays(
                [pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(accepted, pa.bool_())],
                ["lang_pred", "score", "accepted"],
            )

    docs = docs.drop("lang_pred", "score", "accepted")
    return with_fields(docs, run, "lang_pred string, score double, accepted boolean", text)
