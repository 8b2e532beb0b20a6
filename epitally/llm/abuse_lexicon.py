"""The abuse grammar's default lexicon, and functions to learn additional insults from labelled texts.

A lexicon entry is either a lower-case word or a stem followed by ``*``, which matches any word with that prefix.
"""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode_outer, log, when

from epitally.llm.abuse_grammar import (
    ADDRESSEE,
    BYSTANDER,
    INTENT,
    NEGATOR,
    PLAIN,
    QUOTE,
    REPORT,
    SLUR,
    VIOLENCE,
)
from epitally.llm.frames import map_texts

# Common English, German, French and Spanish words, grouped by grammar tag.
_WORDS_BY_TAG = {
    SLUR: """
        asshole* bastard* bitch* clown clowns cretin* disgusting dumb dumbass idiot* imbecil* jerk loser losers
        moron* pathetic scum scumbag* stupid trash vermin worthless
        abschaum arschloch dummkopf trottel  abruti* connard* crétin* imbécile*  estúpid* gilipollas imbécil*
    """,
    VIOLENCE: "beat burn choke destroy hang hurt kill murder punch shoot stab strangle",
    INTENT: "going gonna i'll must shall should wanna want we'll will would",
    ADDRESSEE: "you you're your yourself yourselves  dich dir  toi tu vous  eres tú usted",
    BYSTANDER: "he's her him people she she's them they they're",
    NEGATOR: "ain't aren't can't don't isn't never nobody not wasn't won't wouldn't  kein nicht  jamais pas  nunca",
    REPORT: "called calling calls claimed quoted said says shouted told wrote  nannte sagte  disait  dijo",
    QUOTE: '" “ ” „ « »',
}
DEFAULT_LEXICON = {
    word: tag for tag, words in _WORDS_BY_TAG.items() for word in words.split()
}

TOKEN_PATTERN = re.compile(r"""\w+(?:'\w+)*|["“”„«»]""")

_STEM_LENGTHS = range(3, 9)
# A stem's evidence count in a text is the number of distinct words it matches, capped at this value.
_MAX_EVIDENCE_PER_TEXT = 3
# A toxic text is fully covered once this many of its words are known insults.
_COVERAGE_THRESHOLD = 2


def candidate_entries(word: str) -> list[str]:
    """Return the lexicon entries that would match ``word``, most specific first."""
    return [
        word,
        *(
            f"{word[:length]}*"
            for length in reversed(_STEM_LENGTHS)
            if length <= len(word)
        ),
    ]


def tag_of(word: str, lexicon: dict[str, int]) -> int:
    """Return the tag of the most specific entry matching ``word``, or ``PLAIN`` if there is none."""
    return next(
        (lexicon[entry] for entry in candidate_entries(word) if entry in lexicon), PLAIN
    )


def learn_insults(examples: DataFrame, significance_level: float = 1e-4) -> list[str]:
    """Learn entries covering the ``toxic`` examples (lower-case ``text``) that the built-in insults do not cover.

    An entry is a candidate if most of its evidence comes from toxic texts and it is overrepresented in them,
    with a Chernoff bound below ``significance_level``. Candidates are then selected by greedy set cover,
    which excludes the harmless words of a toxic text that has many near-duplicates.
    """
    label_counts = dict(examples.groupBy("toxic").count().collect())
    if len(label_counts) < 2:
        return []
    toxic = col("in_toxic")
    clean = col("in_clean")
    log_likelihood_ratio = sum(
        when(
            count > 0,
            count
            * log(
                count
                / (toxic + clean)
                * sum(label_counts.values())
                / label_counts[label]
            ),
        ).otherwise(0)
        for label, count in ((True, toxic), (False, clean))
    )
    entries = explode_outer(
        map_texts(col("text"), _count_evidence_batch, "map<string, int>")
    ).alias("entry", "evidence")
    toxic_evidence = col("toxic").cast("int") * col("evidence")
    candidates = (
        examples.select("toxic", entries)
        .groupBy("entry")
        .agg(
            F.sum(toxic_evidence).alias("in_toxic"),
            F.sum(col("evidence") - toxic_evidence).alias("in_clean"),
        )
        .filter(
            (toxic > clean)
            & (toxic * label_counts[False] > clean * label_counts[True])
            & (log_likelihood_ratio >= -math.log(significance_level))
        )
        .filter(~col("entry").isin(*DEFAULT_LEXICON))
    )
    ranked = sorted(
        candidates.collect(),
        key=lambda row: (row.in_toxic, len(row.entry), row.entry),
        reverse=True,
    )
    clean_counts = {row.entry: row.in_clean for row in ranked}
    known_insults = [entry for entry, tag in DEFAULT_LEXICON.items() if tag == SLUR]
    entry_ids = {
        entry: entry_id
        for entry_id, entry in enumerate([*clean_counts, *known_insults])
    }

    # Collect integer ids rather than strings: each near-duplicate of a long text repeats thousands of candidates.
    def encode_evidence(texts: pa.Array) -> pa.Array:
        evidence = map(_count_evidence, texts.to_pylist())
        encoded = (
            [(entry_ids[entry], n) for entry, n in pairs if entry in entry_ids]
            for pairs in evidence
        )
        return pa.array(encoded, pa.map_(pa.int32(), pa.int8()))

    toxic_texts = examples.filter("toxic").select(
        map_texts(col("text"), encode_evidence, "map<int, tinyint>")
    )
    return _greedy_set_cover(
        toxic_texts.toArrow().column(0).combine_chunks(), known_insults, clean_counts
    )


def _count_evidence(text: str) -> list[tuple[str, int]]:
    counts = Counter(
        entry
        for word in set(TOKEN_PATTERN.findall(text))
        for entry in candidate_entries(word)
    )
    return [(entry, min(n, _MAX_EVIDENCE_PER_TEXT)) for entry, n in counts.items()]


def _count_evidence_batch(texts: pa.Array) -> pa.Array:
    return pa.array(
        map(_count_evidence, texts.to_pylist()), pa.map_(pa.string(), pa.int32())
    )


def _greedy_set_cover(
    toxic_texts: pa.MapArray, known_insults: list[str], clean_counts: dict[str, int]
) -> list[str]:
    """Select entries greedily by gain: additional coverage of toxic texts minus evidence from clean texts.

    Each text is a map of entry id to evidence count. Ids enumerate ``clean_counts`` followed by
    ``known_insults``, and ties are broken by lowest id.
    """
    offsets, entry_ids, evidence = map(
        np.asarray, (toxic_texts.offsets, toxic_texts.keys, toxic_texts.items)
    )
    candidates = list(clean_counts)
    gains = -np.array([*clean_counts.values(), *[0] * len(known_insults)], np.int64)
    deficits = np.zeros(len(toxic_texts), np.int64)

    def set_coverage_deficit(text: int, count: int) -> None:
        text_slice = slice(offsets[text], offsets[text + 1])
        count = max(count, 0)
        gains[entry_ids[text_slice]] += np.minimum(
            evidence[text_slice], count
        ) - np.minimum(evidence[text_slice], deficits[text])
        deficits[text] = count

    def overlaps(entry: str, other: str) -> bool:
        return entry in candidate_entries(
            other.rstrip("*")
        ) or other in candidate_entries(entry.rstrip("*"))

    for text, text_slice in enumerate(map(slice, offsets, offsets[1:])):
        set_coverage_deficit(
            text,
            _COVERAGE_THRESHOLD
            - evidence[text_slice][entry_ids[text_slice] >= len(candidates)].sum(),
        )
    selected = []
    while candidates and gains[best_id := int(gains[: len(candidates)].argmax())] > 0:
        gains[best_id] = 0
        if not any(
            overlaps(candidates[best_id], other)
            for other in (*known_insults, *selected)
        ):
            selected.append(candidates[best_id])
            positions = np.flatnonzero(entry_ids == best_id)
            for text, coverage in zip(
                np.searchsorted(offsets, positions, "right") - 1, evidence[positions]
            ):
                set_coverage_deficit(text, deficits[text] - coverage)
    return selected
