"""Name keys: accent folding and the odds-feed English name key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accented letters folded to a plain letter, one for one, listed as
# (accented letters, plain letter). Characters not listed, such as ã, õ or ß,
# are kept as they are.
SINGLE_LETTER_FOLDS = [
    ("ç", "c"),
    ("áàäâå", "a"),
    ("éèëê", "e"),
    ("íìïî", "i"),
    ("óòöôø", "o"),
    ("úùüû", "u"),
    ("ÿ", "y"),
    ("ñ", "n"),
    ("Ø", "O"),
    ("ÅÁÀÂÄ", "A"),
    ("ÈÉÊË", "E"),
    ("ÍÎÏÌ", "I"),
    ("ÒÓÔÖ", "O"),
    ("ÚÙÛÜ", "U"),
    ("Ÿ", "Y"),
    ("Ç", "C"),
]

# Ligatures folded to two letters.
LIGATURE_FOLDS = [("æ", "ae"), ("œ", "oe"), ("Æ", "AE"), ("Œ", "OE")]


def fold_accents(name: Column) -> Column:
    """Fold the listed accented letters; no case folding, trimming or normalisation."""
    source = "".join(letters for letters, _ in SINGLE_LETTER_FOLDS)
    target = "".join(plain * len(letters) for letters, plain in SINGLE_LETTER_FOLDS)
    folded = F.translate(name, source, target)
    for ligature, plain in LIGATURE_FOLDS:
        folded = F.replace(folded, F.lit(ligature), F.lit(plain))
    return folded


def odds_name_key(name_en: Column) -> Column:
    """English odds-feed name with every ``Utd`` written out as ``United``."""
    return F.replace(name_en, F.lit("Utd"), F.lit("United"))


def clean_label(text: Column) -> Column:
    """Drop a leading byte-order mark, then outer spaces."""
    return F.trim(F.regexp_replace(text, r"^\x{FEFF}", ""))
