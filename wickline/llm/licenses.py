"""License detection using a positional inverted index of each template's rarest words.

Template words are weighted by their inverse document frequency (IDF) in the corpus. The index maps
the highest-IDF words of each template's first key phrase to postings, which hold the template id
and the word's position. Each indexed word found in a document votes for a template start position.
A position becomes a candidate only if all of the template's postings vote for it. Candidates are
verified against the key phrases and then scored against the full template.

Indexed words are required for a match, so the lookup has no false negatives. The index size depends
only on the templates, so it is embedded in the query plan as a literal. No text is shuffled, and
all matching runs in the JVM.
"""

import math
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_intersect,
    exists,
    explode,
    flatten,
    forall,
    get,
    greatest,
    least,
    lit,
    pmod,
    regexp_extract_all,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from wickline.llm.columns import (
    ascii_lower,
    nested_literal,
    let,
    sanitise_text,
    with_struct_fields,
)
from wickline.llm.license_templates import TEMPLATES, LicenseTemplate

# Matches a word in lowercased text: a sequence of ASCII letters, digits and non-ASCII characters.
LICENSE_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Key phrases with fewer words than this repeat their postings to reach the count.
_POSTINGS_PER_TEMPLATE = 3
# A vote packs a template id and a position into one long, with the position in this many low bits.
_POSITION_BITS = 32

_INDEX_TYPE = "map<string, array<struct<rank: int, vote: long>>>"
_TEMPLATES_TYPE = """array<struct<label: string, kind: string, lead: int,
    words: array<struct<word: string, weight: double>>,
    phrases: array<struct<place: int, words: array<string>>>>>"""


@dataclass(frozen=True)
class LicenseIndex:
    """License templates and the IDF of every word they contain."""

    templates: Sequence[LicenseTemplate]
    idf: Mapping[str, float]

    def postings(self) -> dict[str, list[dict[str, int]]]:
        """Map each indexed word to its postings: its IDF ``rank`` within a template and a ``vote``.

        Adding the word's position in a document to the vote gives the template id in the high bits
        and the start position of the template's first key phrase in the low bits.
        """
        postings = defaultdict(list)
        for template_id, template in enumerate(self.templates):
            _, phrase = parse_template_text(template.wording)[1][0]
            rarest_first = sorted(
                enumerate(phrase), key=lambda entry: -self.idf[entry[1]]
            )
            for rank, (pos, word) in enumerate(
                (rarest_first * _POSTINGS_PER_TEMPLATE)[:_POSTINGS_PER_TEMPLATE]
            ):
                postings[word].append(
                    {"rank": rank, "vote": (template_id << _POSITION_BITS) - pos}
                )
        return postings


def parse_template_text(
    template_text: str,
) -> tuple[list[str], list[tuple[int, list[str]]]]:
    """Parse a template into its words and a ``(word offset, words)`` pair for each key phrase."""
    words, phrases = [], []
    for i, segment in enumerate(
        re.split(r"\[([^\[\]]*)\]", template_text.encode().lower().decode())
    ):
        segment_words = re.findall(LICENSE_WORD_PATTERN, segment)
        if i % 2 and segment_words:
            phrases.append((len(words), segment_words))
        words += segment_words
    if not phrases:
        raise ValueError(f"the template {template_text!r} has no [key phrase]")
    return words, phrases


def fit_license_index(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    text_col: str = "text",
) -> LicenseIndex:
    """Build an index by computing the IDF of each template word over ``docs``.

    Only document counts are collected to the driver. Null and empty texts count as documents with
    no words, and duplicate rows are counted separately. Empty input gives all words equal weight.
    """
    if not templates:
        raise ValueError("need at least one template")
    vocabulary = sorted(
        {
            word
            for template in templates
            for word in parse_template_text(template.wording)[0]
        }
    )
    doc_words = array_distinct(
        F.filter(_tokenize(text_col), lambda word: word.isin(vocabulary))
    )
    # Words are never empty, so an empty-string sentinel counts all documents in the same pass.
    grouped = docs.select(explode(array_append(doc_words, "")).alias("word")).groupBy(
        "word"
    )
    doc_counts = defaultdict(int, grouped.count().collect())
    idf = {
        word: math.log((doc_counts[""] + 1) / (doc_counts[word] + 0.5))
        for word in vocabulary
    }
    return LicenseIndex(tuple(templates), idf)


def with_licenses(
    docs: DataFrame,
    index: LicenseIndex,
    min_score: float = 0.7,
    slack: int = 4,
    text_col: str = "text",
) -> DataFrame:
    """Add ``n_words`` and ``licenses``, a sorted array of ``(start, end, label, kind, score)``.

    A template matches wherever its first key phrase occurs, provided its other key phrases are
    within ``slack`` words of their expected positions and the score is at least ``min_score``. The
    score is the IDF-weighted fraction of template words found within that same tolerance. ``start``
    and ``end`` are zero-based word offsets. ASCII case, ASCII punctuation and line breaks are
    ignored.

    All matches are returned, including overlaps and ties. Null and empty texts have no words and no
    matches. Runtime is linear in text length. Each result depends only on the row's text, so
    duplicate rows get the same result and empty input gives empty output. Existing columns with the
    two output names are overwritten; all others are preserved.
    """
    if slack < 0:
        raise ValueError("the slack must not be negative")
    postings = index.postings()
    rarest_words = [
        word
        for word, entries in postings.items()
        if any(p["rank"] == 0 for p in entries)
    ]

    def detect_licenses(words: Column) -> Column:
        matches = _verify_candidates(
            words, _find_candidates(words, postings), index, slack
        )
        accepted = sort_array(
            F.filter(matches, lambda match: match["score"] >= min_score)
        )
        licenses = when(
            exists(words, lambda word: word.isin(rarest_words)), accepted
        ).otherwise(array())
        return struct(
            size(words).cast("long").alias("n_words"), licenses.alias("licenses")
        )

    return with_struct_fields(docs, let(_tokenize(text_col), detect_licenses))


def _tokenize(text_col: str) -> Column:
    return regexp_extract_all(
        let(sanitise_text(text_col), ascii_lower), lit(LICENSE_WORD_PATTERN), 0
    )


def _find_candidates(words: Column, postings: Mapping[str, list]) -> Column:
    """Return the votes (packed template id and position) shared by postings of every rank."""
    postings_map = nested_literal(postings, _INDEX_TYPE)

    def lookup_postings(word: Column, pos: Column) -> Column:
        hits = transform(
            postings_map[word],
            lambda posting: posting.withField("vote", posting["vote"] + pos),
        )
        return when(word.isin(list(postings)), hits)

    def intersect_votes(hits: Column) -> Column:
        def votes_for_rank(rank: int) -> Column:
            return F.filter(hits, lambda hit: hit["rank"] == rank)["vote"]

        return reduce(
            array_intersect, map(votes_for_rank, range(_POSTINGS_PER_TEMPLATE))
        )

    return let(
        flatten(array_compact(transform(words, lookup_postings))), intersect_votes
    )


def _verify_candidates(
    words: Column, votes: Column, index: LicenseIndex, slack: int
) -> Column:
    """Return a scored match for each in-bounds vote, or null if a key phrase is missing."""
    templates = nested_literal(
        [_template_to_record(t, index.idf) for t in index.templates], _TEMPLATES_TYPE
    )
    shifts = lit(sorted(range(-slack, slack + 1), key=abs))

    def phrase_matches_at(phrase: Column, pos: Column) -> Column:
        return when(pos >= 0, F.slice(words, pos + 1, size(phrase))).eqNullSafe(phrase)

    def match_template(template: Column, start: Column) -> Column:
        def is_phrase_present(phrase: Column) -> Column:
            expected_pos = start + phrase["place"]
            return exists(
                shifts,
                lambda shift: phrase_matches_at(phrase["words"], expected_pos + shift),
            )

        def is_word_missing(entry: Column, pos: Column) -> Column:
            word = entry["word"]
            return ~exists(
                shifts, lambda shift: get(words, start + pos + shift).eqNullSafe(word)
            )

        phrases = template["phrases"]
        is_anchored = phrase_matches_at(phrases[0]["words"], start + template["lead"])
        missing_weights = F.filter(template["words"], is_word_missing)["weight"]
        score = aggregate(missing_weights, lit(1.0), lambda acc, weight: acc - weight)
        match = struct(
            greatest(start, lit(0)).cast("long").alias("start"),
            least(start + size(template["words"]), size(words))
            .cast("long")
            .alias("end"),
            template["label"].alias("label"),
            template["kind"].alias("kind"),
            score.alias("score"),
        )
        return when(is_anchored & forall(phrases, is_phrase_present), match)

    def verify_vote(vote: Column) -> Column:
        template = templates[shiftright(vote, _POSITION_BITS).cast("int")]
        return match_template(
            template, (vote % (1 << _POSITION_BITS)).cast("int") - template["lead"]
        )

    # A negative start position borrows from the high bits and wraps past the end of the text.
    valid_votes = F.filter(
        votes, lambda vote: pmod(vote, lit(1 << _POSITION_BITS)) < size(words)
    )
    return transform(valid_votes, verify_vote)


def _template_to_record(template: LicenseTemplate, idf: Mapping[str, float]) -> dict:
    words, phrases = parse_template_text(template.wording)
    total_idf = sum(idf[word] for word in words)
    return {
        "label": template.label,
        "kind": template.kind,
        "lead": phrases[0][0],
        "words": [{"word": word, "weight": idf[word] / total_idf} for word in words],
        "phrases": [{"place": pos, "words": phrase} for pos, phrase in phrases],
    }
