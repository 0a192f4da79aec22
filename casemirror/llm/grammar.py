"""A weighted finite-state grammar for scoring abusive clauses.

Five small transducers each read a clause symbol by symbol, rewriting some symbols and assigning weights. They are
composed into one automaton, which scores each insult and threat in a clause by the product of the five weights:

* Insult: an insult has a higher weight when it directly follows another.
* Threat: the speaker states an intent to commit violence, or wishes death on someone.
* Target: the object of the threatening verb, or the person an insult or death wish refers to.
* Negation: applies to the next predicate and, after a verb of belief or speech, also to the next subject.
* Reported speech: text that is quoted or attributed to someone other than the speaker.

The symbols are language-independent; `word_classes` maps words to them.
"""

from collections.abc import Callable, Hashable, Iterable
from functools import reduce
from typing import NamedTuple

# Input symbols (word classes). An OBJECT is a person in a form that can also precede its verb, as in German or French.
WORD, FILLER, INSULT, SPEAKER, PERSON, OBJECT = "wfiSPO"
FUTURE, WISH, VIOLENCE, DEATH, NEGATION, BELIEF, SPEECH = "FWVDNBR"
QUOTE, PAUSE, END = BREAKS = '",.'
SYMBOLS = "wfiSPOFWVDNBR" + BREAKS

# Output symbols emitted by the transducers.
ABUSE, MENACE, CURSE, THREAT = "AMCT"
MATCH_SYMBOLS = ABUSE + THREAT

# Maximum number of ordinary words between an intent or wish and its verb, and between a person and their predicate.
INTENT_REACH, TARGET_REACH = 3, 1

# Weight multipliers for consecutive insults, targeted matches, untargeted threats, negated matches and matches in
# reported speech.
HEAPED = 1.25
AIMED = 2.0
AIMLESS = 0.02
NEGATED = 0.02
REPORTED = 0.03


class Transducer(NamedTuple):
    """A weighted transducer. `step(state, symbol)` returns (next state, output symbol, multiplicative weight)."""

    start: Hashable
    step: Callable[[Hashable, str], tuple[Hashable, str, float]]


class _Open(NamedTuple):
    """An active symbol and the number of additional ordinary words for which it stays in scope."""

    symbol: str | None = None
    reach: int = 0

    def after(self, symbol: str) -> "_Open":
        if symbol in BREAKS or (symbol == WORD and not self.reach):
            return _Open()
        return _Open(self.symbol, self.reach - (symbol == WORD))


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Return a transducer that feeds the output of `first` into `second`."""

    def step(states: tuple, symbol: str) -> tuple[tuple, str, float]:
        first_state, first_output, first_weight = first.step(states[0], symbol)
        second_state, output, second_weight = second.step(states[1], first_output)
        return (first_state, second_state), output, first_weight * second_weight

    return Transducer((first.start, second.start), step)


def _insult_transition(after_insult: bool, symbol: str) -> tuple[bool, str, float]:
    if symbol == INSULT:
        return True, ABUSE, HEAPED if after_insult else 1.0
    return False, symbol, 1.0


def _threat_transition(state: _Open, symbol: str) -> tuple[_Open, str, float]:
    if symbol in (SPEAKER, WISH):
        return _Open(symbol, INTENT_REACH), symbol, 1.0
    if state.symbol == SPEAKER:
        next_state = state if symbol in (FILLER, NEGATION, OBJECT) else _Open()
        return (
            _Open(FUTURE, INTENT_REACH) if symbol == FUTURE else next_state,
            symbol,
            1.0,
        )
    output = {(FUTURE, VIOLENCE): MENACE, (WISH, DEATH): CURSE}.get(
        (state.symbol, symbol), symbol
    )
    return state.after(symbol), output, 1.0


def _target_transition(state: _Open, symbol: str) -> tuple[_Open, str, float]:
    has_target = state.symbol in (PERSON, OBJECT)
    expects_object = state.symbol == MENACE
    if symbol in (PERSON, OBJECT):
        # A preceding verb was already scored as an untargeted threat, so its object adds only the difference.
        return _Open(symbol, TARGET_REACH), *(
            (THREAT, AIMED - AIMLESS) if expects_object else (symbol, 1.0)
        )
    if symbol == MENACE:
        return (
            (_Open(), THREAT, AIMED)
            if state.symbol == OBJECT
            else (_Open(MENACE), THREAT, AIMLESS)
        )
    if symbol == CURSE:
        return _Open(), THREAT, AIMED if has_target else AIMLESS
    next_state = _Open() if expects_object and symbol != FILLER else state.after(symbol)
    return next_state, symbol, AIMED if symbol == ABUSE and has_target else 1.0


def _negation_transition(
    scope: str | None, symbol: str
) -> tuple[str | None, str, float]:
    if symbol in WORD + BREAKS or (scope == NEGATION and symbol == PERSON):
        return None, symbol, 1.0
    if scope and symbol in (BELIEF, SPEECH):
        return BELIEF, symbol, 1.0
    return (
        scope or (NEGATION if symbol == NEGATION else None),
        symbol,
        NEGATED if scope and symbol in MATCH_SYMBOLS else 1.0,
    )


def _reported_speech_transition(
    state: tuple[str | None, bool], symbol: str
) -> tuple[tuple[str | None, bool], str, float]:
    attribution, in_quotes = state
    weight = (
        REPORTED
        if symbol in MATCH_SYMBOLS and (attribution == SPEECH or in_quotes)
        else 1.0
    )
    if attribution == SPEAKER:
        attribution = (
            SPEAKER
            if symbol in (SPEAKER, FILLER, NEGATION, FUTURE, PERSON, OBJECT)
            else None
        )
    elif attribution is None and symbol in (SPEAKER, SPEECH):
        attribution = symbol
    return (attribution, in_quotes != (symbol == QUOTE)), symbol, weight


TRANSDUCERS = (
    Transducer(False, _insult_transition),
    Transducer(_Open(), _threat_transition),
    Transducer(_Open(), _target_transition),
    Transducer(None, _negation_transition),
    Transducer((None, False), _reported_speech_transition),
)


class ClauseGrammar:
    """A lazy composition of transducers. Each arc is computed on first use and then cached."""

    def __init__(self, transducers: Iterable[Transducer] = TRANSDUCERS):
        self._composed = reduce(compose, transducers)
        self._states, self._numbers = [self._composed.start], {self._composed.start: 0}
        self._arcs: dict[tuple[int, str], tuple[int, str, float]] = {}

    def weigh(
        self, symbols: str, insult_strengths: Iterable[float], threat_strength: float
    ) -> float:
        """Score a clause's symbols using the given insult and threat strengths. Return 0 if nothing matches."""
        state = 0
        score = 0.0
        strengths = iter(insult_strengths)
        for symbol in symbols:
            state, output, weight = self._arcs.get((state, symbol)) or self._new_arc(
                state, symbol
            )
            if output in MATCH_SYMBOLS:
                score += weight * (
                    next(strengths) if output == ABUSE else threat_strength
                )
        return score

    def _new_arc(self, state: int, symbol: str) -> tuple[int, str, float]:
        next_state, output, weight = self._composed.step(self._states[state], symbol)
        if next_state not in self._numbers:
            self._numbers[next_state] = len(self._states)
            self._states.append(next_state)
        return self._arcs.setdefault(
            (state, symbol), (self._numbers[next_state], output, weight)
        )
