"""A weighted finite-state grammar for scoring abusive clauses, composed from five transducers.

The input is one tag per word of a clause. Each transducer passes through or rewrites the tags and has a weight
on every arc. A clause's score is the total weight of its path through the composed transducer (Mohri, 1997):

    what an idiot  1.0     you are not an idiot  0.25     kill the process   0.0
    you idiot      2.0     she said "you idiot"  0.25     I will kill you    3.0
"""

from collections.abc import Callable, Hashable, Iterable
from dataclasses import dataclass
from functools import reduce

# The lexicon assigns all tags except INSULT and THREAT, which the grammar emits for the word that completes a match.
TAGS = range(11)
(
    PLAIN,
    SLUR,
    VIOLENCE,
    INTENT,
    ADDRESSEE,
    BYSTANDER,
    NEGATOR,
    REPORT,
    QUOTE,
    INSULT,
    THREAT,
) = TAGS

_MATCH_WEIGHT = {INSULT: 1.0, THREAT: 3.0}
# Fraction of a match's weight that is subtracted for negation or reported speech.
_MITIGATION_DISCOUNT = 0.75

Arc = tuple[Hashable, int, float]


@dataclass(frozen=True)
class Transducer:
    """A deterministic transducer with start state 0. ``arcs[state][tag]`` is (next state, output tag, weight)."""

    arcs: list[list[Arc]]

    @classmethod
    def from_rule(
        cls, rule: Callable[[Hashable, int], Arc], start: Hashable
    ) -> "Transducer":
        """Build the transition table of ``rule`` for all states reachable from ``start``."""
        states, state_ids, arcs = [start], {start: 0}, []
        for state in states:
            outgoing = [rule(state, tag) for tag in TAGS]
            for next_state, _, _ in outgoing:
                if next_state not in state_ids:
                    state_ids[next_state] = len(states)
                    states.append(next_state)
            arcs.append(
                [
                    (state_ids[next_state], output_tag, weight)
                    for next_state, output_tag, weight in outgoing
                ]
            )
        return cls(arcs)

    def then(self, other: "Transducer") -> "Transducer":
        """Compose two transducers, feeding this one's output into ``other``."""

        def composed_rule(states: tuple[int, int], tag: int) -> Arc:
            first_state, intermediate_tag, first_weight = self.arcs[states[0]][tag]
            second_state, output_tag, second_weight = other.arcs[states[1]][
                intermediate_tag
            ]
            return (first_state, second_state), output_tag, first_weight + second_weight

        return self.from_rule(composed_rule, (0, 0))

    def weigh(self, tags: Iterable[int]) -> float:
        """Return the total path weight for ``tags``."""
        state, total = 0, 0.0
        for tag in tags:
            state, _, weight = self.arcs[state][tag]
            total += weight
        return total


def build_abuse_grammar() -> Transducer:
    """Build a scorer for insults and threats that discounts negated or reported ones and boosts targeted insults."""
    rules = [
        (_insult_transition, False),
        (_threat_transition, (1, 0)),
        (_negation_transition, 0),
        (_reported_speech_transition, (0, False)),
        (_target_transition, (0, 0)),
    ]
    return reduce(
        Transducer.then, (Transducer.from_rule(rule, start) for rule, start in rules)
    )


def _update_cue_scope(words_left: int, is_cue: bool, scope_length: int) -> int:
    """Return the number of words left in a cue's scope: reset to ``scope_length`` on a cue, otherwise count down."""
    return scope_length if is_cue else max(words_left - 1, 0)


def _insult_transition(after_slur: bool, tag: int) -> Arc:
    """Match consecutive abusive words as a single insult."""
    if tag != SLUR:
        return False, tag, 0.0
    return (True, PLAIN, 0.0) if after_slur else (True, INSULT, _MATCH_WEIGHT[INSULT])


def _threat_transition(state: tuple[int, int], tag: int) -> Arc:
    """Match a violent verb aimed at a person, if it follows an intent cue or starts the clause (imperative)."""
    intent_scope, violence_scope = state
    if violence_scope and tag in (ADDRESSEE, BYSTANDER):
        return (0, 0), THREAT, _MATCH_WEIGHT[THREAT]
    return (
        (
            _update_cue_scope(intent_scope, tag == INTENT, 3),
            _update_cue_scope(violence_scope, tag == VIOLENCE and intent_scope > 0, 2),
        ),
        tag,
        0.0,
    )


def _mitigation_transition(state: Hashable, tag: int, is_mitigated: bool) -> Arc:
    if is_mitigated and tag in _MATCH_WEIGHT:
        return state, PLAIN, -_MITIGATION_DISCOUNT * _MATCH_WEIGHT[tag]
    return state, tag, 0.0


def _negation_transition(negated: int, tag: int) -> Arc:
    """Discount a match within the scope of a negator."""
    return _mitigation_transition(
        _update_cue_scope(negated, tag == NEGATOR, 4), tag, negated > 0
    )


def _reported_speech_transition(state: tuple[int, bool], tag: int) -> Arc:
    """Discount a match inside quotation marks or within the scope of a reporting verb."""
    report_scope, in_quotes = state
    return _mitigation_transition(
        (
            _update_cue_scope(report_scope, tag == REPORT, 8),
            in_quotes != (tag == QUOTE),
        ),
        tag,
        in_quotes or report_scope > 0,
    )


def _target_transition(state: tuple[int, int], tag: int) -> Arc:
    """Weight an unmitigated insult 2x if it closely follows the addressee, or 1.5x if it follows a third party."""
    addressee_scope, bystander_scope = state
    if tag == INSULT:
        return (0, 0), tag, 1.0 if addressee_scope else 0.5 if bystander_scope else 0.0
    return (
        (
            _update_cue_scope(addressee_scope, tag == ADDRESSEE, 4),
            _update_cue_scope(bystander_scope, tag == BYSTANDER, 4),
        ),
        tag,
        0.0,
    )
