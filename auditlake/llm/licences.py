"""Recognise texts that are a known licence as a whole, by canonical digest."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Lines that name a copyright owner differ from copy to copy and are left out, as are list markers and rights lines.
_OWNER = (r"(?m)^[^\w\n]*(?:copyright\W*(?:\(c\)|©|\d|<|\[)|\(c\)\s*\d|©)[^\n]*$|all rights reserved"
          r"|^[ \t/#;*]*(?:\(?[0-9a-z]\)|[0-9]{1,2}\.|[*•-])(?=\s)")
#: The line that closes a licence's terms where an appendix follows.
_END = "END OF TERMS AND CONDITIONS"
#: Short licences have no title of their own; their copies usually begin with one of these names.
_TITLES = {
    "0BSD": ("BSD Zero Clause License", "Zero-Clause BSD License", "Zero-Clause BSD", "BSD 0-Clause License", "0BSD License",
             "0BSD", "Free Public License 1.0.0"),
    "BSD-2-Clause": ("BSD 2-Clause License", "2-Clause BSD License", "BSD 2-Clause", 'BSD 2-Clause "Simplified" License',
                     "Simplified BSD License", "FreeBSD License", "BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "3-Clause BSD License", "BSD 3-Clause", 'BSD 3-Clause "New" or "Revised" License',
                     "New BSD License", "Revised BSD License", "Modified BSD License", "BSD License"),
    "ISC": ("ISC License", "ISC", "ISC License (ISCL)"),
    "MIT": ("MIT License", "MIT", "Expat License", "MIT License (Expat)"),
    "Unlicense": ("Unlicense",),
    "Zlib": ("zlib License", "zlib", "zlib/libpng License"),
}
#: Spellings that licence texts use for the same word, after punctuation has become spaces.
_SPELLINGS = {
    "licence": "license", "sub license": "sublicense", "non infringement": "noninfringement",
    "copyright owner": "copyright holder", "isation": "ization", "ise ": "ize ", "ised ": "ized ", "ising ": "izing ",
    "our ": "or ", "oured ": "ored ", "centre": "center", "defence": "defense", "offence": "offense",
    "acknowledgement": "acknowledgment", "judgement": "judgment", "fulfilment": "fulfillment", "whilst": "while",
    "per cent": "percent", "programme ": "program ", "artefact": "artifact", "catalogue": "catalog", "analogue": "analog",
}


def canonical_text(text: Column) -> Column:
    """``text`` in lower case, as words with single spaces, without owner lines and with one spelling per word."""
    words = F.regexp_replace(F.regexp_replace(F.lower(text), _OWNER, " "), r"[^\p{L}\p{N}]+", " ")
    spelled = F.concat(F.trim(words), F.lit(" "))
    for other, usual in _SPELLINGS.items():
        spelled = F.replace(spelled, F.lit(other), F.lit(usual))
    return F.trim(spelled)


def licence_digest(text: Column) -> Column:
    """SHA-256 of the canonical text."""
    return F.sha2(canonical_text(text).cast("binary"), 256)


def _headings(licence: str) -> list[str]:
    """What copies of ``licence`` have above the stored text: nothing, or a title, or "License" and perhaps a title."""
    titles = [f"{article}{title}{short}" for title in _TITLES.get(licence, ())
              for article in ("", "The ") for short in ("", f" ({licence})")]
    return ["", *titles, *[f"License\n{title}" for title in ("", *titles) if titles]]


def known_licences(spark: SparkSession) -> DataFrame:
    """(licence, digest) of the licence texts that come with the library, named by their short identifiers.

    A licence with an appendix after its terms is known with and without it,
    and a short licence with and without its usual titles.
    """
    texts = []
    for file in sorted((Path(__file__).parent / "licence_texts").glob("*.txt")):
        text = file.read_text("utf-8")
        terms, end, _ = text.partition(_END)
        texts += [(file.stem, f"{heading}\n{t}") for t in {text, terms + end} for heading in _headings(file.stem)]
    rows = spark.createDataFrame(texts, "licence string, text string")
    return rows.select("licence", licence_digest(F.col("text")).alias("digest")).distinct()


def match_licences(docs: DataFrame, known: DataFrame, *, text_col: str = "text") -> DataFrame:
    """``docs`` with ``licence_digest`` and ``licence``, null unless the whole text is a known licence.

    ``known`` has (licence, digest); licences with equal digests give the first
    name.  A text that holds more than a licence isn't one, so nothing but
    exact canonical equality matches.

    Null texts have a null digest and no licence, and texts without a letter or
    digit match nothing; repeated rows are kept; an empty table gives no rows.
    Columns of ``docs`` named like the new ones are replaced.
    """
    empty = F.sha2(F.lit("").cast("binary"), 256)
    names = (known.filter(F.col("digest") != empty).groupBy(F.col("digest").alias("licence_digest"))
             .agg(F.min("licence").alias("licence")))
    return (docs.drop("licence", "licence_digest").withColumn("licence_digest", licence_digest(F.col(text_col)))
            .join(names, "licence_digest", "left"))
