"""A grammar for detecting abusive clauses: a lexicon and five transducers composed into one.

The lexicon maps words to symbols. The reported speech and negation transducers then neutralise
insults and harm verbs in their scope, so the threat, insult and target transducers score only what
the author asserts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

from clipkeep.llm.transducers import ANY, Rule, Transducer
from clipkeep.session import register_pickle_by_value

register_pickle_by_value(__name__)

STEM_LENGTHS = range(3, 9)

# Untrained log-odds added by each pattern. The bias is the log-odds of a text with no matches.
PRIOR_WEIGHTS = {
    "insult": 2.5,
    "further_insult": 2.5,
    "aimed_insult": 2.5,
    "threat": 0.5,
    "aimed_threat": 5.0,
    "negated": 0.1,
    "reported": 0.2,
}
PRIOR_BIAS = -3.0
# These patterns indicate a text's topic rather than abuse, so each counts at most once per text.
COUNT_ONCE_PATTERNS = ("threat", "negated", "reported")

_ABUSE_CLASSES = ("insult", "harm", "contest")
_SYMBOLS = """
    word insult harm contest injury intent threat challenge target filler negation speaker report
    quote pause stop line
""".split()
_QUOTES = '"“”„«»'
# Matches a quotation mark and any quotation it opens. After a digit, the mark denotes inches.
_QUOTATION = re.compile(rf"[{_QUOTES}]((?<!\d.)[^{_QUOTES}\n]*[{_QUOTES}])?")
_TOKEN = re.compile(rf"\w+(?:'\w+)?|[.!?;,\n{_QUOTES}]")
_PUNCTUATION_SYMBOLS = dict.fromkeys(".!?;", "stop") | dict.fromkeys(_QUOTES, "quote")
_PUNCTUATION_SYMBOLS |= {",": "pause", "\n": "line"}


def _parse_word_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


@dataclass(frozen=True)
class Lexicon:
    """Lowercase words for each word class. An insult ending in '*' is matched as a prefix.

    A ``contest`` verb counts as harm only if its target is followed by an ``injury`` word. A
    ``filler`` may precede either the target or the injury.
    """

    insult: frozenset[str] = _parse_word_set(
        "asshole bastard bitch cretin dimwit dumbass halfwit idiot idiots imbecile jackass loser"
        " losers moron morons nitwit scum scumbag stupid"
    )
    harm: frozenset[str] = _parse_word_set(
        "choke hurt kill murder punch shoot stab strangle torture"
    )
    contest: frozenset[str] = _parse_word_set("beat thrash whip")
    injury: frozenset[str] = _parse_word_set(
        "bloody death pulp senseless unconscious up"
    )
    filler: frozenset[str] = _parse_word_set(
        "a all both each every last of one single to"
    )
    speaker: frozenset[str] = _parse_word_set("i i've we we've")
    intent: frozenset[str] = _parse_word_set(
        "going gonna i'll shall should want we'll will"
    )
    target: frozenset[str] = _parse_word_set(
        "he he's her him she she's them they they're you you're your yourself yourselves"
    )
    negation: frozenset[str] = _parse_word_set(
        "ain't aren't didn't doesn't don't isn't never no nobody not wasn't weren't won't wouldn't"
    )
    report: frozenset[str] = _parse_word_set(
        "alleged called claimed quoted reported said says told wrote"
    )
    stop: frozenset[str] = _parse_word_set("although but however")


def tokens(text: str | None) -> list[str]:
    """Tokenise a text into lowercase words, clause delimiters and paired quotation marks."""
    normalised = (text or "").lower().replace("’", "'")
    return _TOKEN.findall(
        _QUOTATION.sub(lambda match: match[0] if match[1] else " ", normalised)
    )


def extract_stems(words: Collection[str]) -> set[str]:
    """Return the wildcard prefixes that can represent ``words`` in a lexicon."""
    prefixes = {
        word[:length]
        for length in STEM_LENGTHS
        for word in words
        if len(word) >= length
    }
    return {f"{prefix}*" for prefix in prefixes}


def _build_transducer(start: str, *rules: Rule) -> Transducer:
    return Transducer.from_rules(_SYMBOLS, start, rules)


# A quotation extends to its closing mark, and reported speech to the end of its clause.
# First-person reports, such as "I said", do not count as reported speech.
REPORTED_SPEECH = _build_transducer(
    "direct",
    Rule(ANY, "line", "direct", output="stop"),
    Rule("quoted", "quote", "direct"),
    Rule(ANY, "quote", "quoted"),
    Rule("direct", "speaker", "own"),
    Rule("own", "word", "still own"),
    *(Rule(state, ANY, "direct") for state in ("own", "still own")),
    Rule("direct", "report", "introduced"),
    *(Rule(state, "stop", "direct") for state in ("introduced", "reported")),
    Rule("reported", "pause", "direct"),
    *(
        Rule(state, symbol, next_state, output="word", weight="reported")
        for state, next_state in (
            ("quoted",) * 2,
            ("introduced", "reported"),
            ("reported",) * 2,
        )
        for symbol in _ABUSE_CLASSES
    ),
    Rule("introduced", ANY, "reported"),
)

# Negation scope spans up to two intervening words, as in "not such an idiot", but ends at a comma.
NEGATION = _build_transducer(
    "asserted",
    Rule(ANY, "stop", "asserted"),
    Rule(ANY, "pause", "asserted"),
    Rule(ANY, "negation", "next"),
    *(
        Rule(state, symbol, state, output="word", weight="negated")
        for state in ("next", "second", "third")
        for symbol in _ABUSE_CLASSES
    ),
    Rule("next", ANY, "second"),
    Rule("second", ANY, "third"),
    Rule("third", ANY, "asserted"),
)

# A harm verb is a threat if it follows an intent word or starts its clause as an imperative.
THREAT = _build_transducer(
    "opening",
    Rule(ANY, "stop", "opening"),
    Rule(ANY, "intent", "announced"),
    Rule("opening", "harm", "inside", output="threat", weight="threat"),
    Rule("announced", "harm", "inside", output="threat", weight="threat"),
    *(
        Rule(state, "contest", "inside", output="challenge")
        for state in ("opening", "announced")
    ),
    Rule("opening", ANY, "inside"),
)

INSULT = _build_transducer(
    "civil",
    Rule(ANY, "stop", "civil"),
    Rule("civil", "insult", "insulting", weight="insult"),
    Rule("insulting", "insult", "insulting", weight="further_insult"),
)

# An insult is targeted if its clause mentions a person; a threat is if its object is a person.
TARGET = _build_transducer(
    "nobody",
    Rule(ANY, "stop", "nobody"),
    Rule(ANY, "threat", "threatening"),
    Rule("threatening", "target", "named", weight="aimed_threat"),
    Rule(ANY, "challenge", "challenging"),
    Rule("challenging", "target", "challenged"),
    Rule("challenged", "injury", "named", weight="aimed_threat"),
    *(
        Rule(state, "filler", state)
        for state in ("threatening", "challenging", "challenged")
    ),
    *(Rule(state, "insult", "insulting") for state in ("threatening", "challenging")),
    *(Rule(state, ANY, "nobody") for state in ("threatening", "challenging")),
    Rule("challenged", "insult", "aimed", weight="aimed_insult"),
    Rule("challenged", ANY, "named"),
    Rule("nobody", "target", "named"),
    Rule("nobody", "insult", "insulting"),
    Rule("named", "insult", "aimed", weight="aimed_insult"),
    Rule("insulting", "target", "aimed", weight="aimed_insult"),
)

GRAMMAR = reduce(
    Transducer.compose, (REPORTED_SPEECH, NEGATION, THREAT, INSULT, TARGET)
)


def match_patterns(
    texts: Iterable[str | None], lexicon: Lexicon
) -> Iterator[Counter[str]]:
    """Yield, for each full text, the match count of each pattern in ``PRIOR_WEIGHTS``."""
    classes = {
        word: name for name, words in reversed(vars(lexicon).items()) for word in words
    }
    classes |= _PUNCTUATION_SYMBOLS
    prefix_len = STEM_LENGTHS[0]
    prefixes = {term[:prefix_len] for term in lexicon.insult if term.endswith("*")}

    def classify_by_stem(token: str) -> str:
        return classes.get(
            token,
            "word" if lexicon.insult.isdisjoint(extract_stems([token])) else "insult",
        )

    for text in texts:
        symbols = [
            (
                classify_by_stem(token)
                if token[:prefix_len] in prefixes
                else classes.get(token, "word")
            )
            for token in tokens(text)
        ]
        # Skip the transducer if there are no abuse symbols, since no pattern can match without one.
        yield (
            Counter()
            if set(symbols).isdisjoint(_ABUSE_CLASSES)
            else GRAMMAR.weigh(symbols)
        )
