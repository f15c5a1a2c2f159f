"""Markov attribution: how much conversion depends on each activity of the adoption journey."""

from collections import defaultdict
from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_append,
    array_prepend,
    arrays_zip,
    col,
    inline,
    lit,
    transform,
    try_divide,
    when,
    xxhash64,
)

from trialmetry.schemas import ACTIVITY_COL
from trialmetry.sources.folders import checkpoint_to_shared_folder
from trialmetry.sources.local import collect_bounded, create_local_dataframe

# Limits for the driver-side solver, which holds three numbers per distinct transition and a dense
# matrix of the high-degree states (128 MB at the limit).
MAX_EDGES = 2_000_000
MAX_DENSE_STATES = 4_000
# A state is eliminated before the dense solve if bypassing it takes at most this many edges.
MAX_BYPASS_EDGES = 256

# Reserved state IDs. Activity states are identified by a hash of the activity name.
START, CONVERTED = 0, 1


def count_transitions(paths: DataFrame) -> DataFrame:
    """Count transitions from each ``state`` (an activity hash or ``START``) to each ``next`` state.

    Non-converting paths end in a null state.
    """
    terminal_state = when(col("converted"), CONVERTED).cast("long")
    states = transform("path", lambda activity: xxhash64(activity))
    transitions = arrays_zip(
        array_prepend("path", lit(None).cast("string")).alias(ACTIVITY_COL),
        array_prepend(states, lit(START).cast("long")).alias("state"),
        array_append(states, terminal_state).alias("next"),
    )
    return (
        paths.select(inline(transitions)).groupBy(ACTIVITY_COL, "state", "next").count()
    )


def _eliminate_sparse_states(transition_probs: dict, predecessors: dict) -> list[tuple]:
    """Eliminate low-degree states in place and return their edges for back-substitution."""

    def count_bypass_edges(state: int) -> int:
        return len(predecessors[state]) * len(transition_probs[state])

    eliminated = []
    for state in sorted(transition_probs, key=count_bypass_edges):
        if state in (START, CONVERTED) or count_bypass_edges(state) > MAX_BYPASS_EDGES:
            continue
        out_edges = transition_probs.pop(state)
        loop_factor = 1 / (1 - out_edges.pop(state, 0))
        in_edges = {
            source: transition_probs[source].pop(state)
            for source in predecessors.pop(state) - {state}
        }
        for target, p_out in out_edges.items():
            predecessors[target].remove(state)
            predecessors[target].update(in_edges)
            for source, p_in in in_edges.items():
                transition_probs[source][target] = (
                    transition_probs[source].get(target, 0) + p_in * loop_factor * p_out
                )
        eliminated.append((state, loop_factor, in_edges, out_edges))
    return eliminated


def compute_conversion_probabilities(
    edges: Iterable[tuple[int, int | None, int]],
) -> dict[int, float]:
    """Return, per state, the probability that a random walk from the start visits it and converts.

    With ``V[i, j]`` the expected visits to j from i, this is ``V[start, j] / V[j, j]`` times
    ``V[j, converted]``. Low-degree states are eliminated first, and only the reduced matrix is
    inverted. The few entries of V needed for the eliminated states are then recovered by
    back-substitution (Erisman and Tinney, 1975).
    """
    transition_counts = defaultdict(dict, {START: {}, CONVERTED: {}})
    predecessors = defaultdict(set)
    for state, target, count in edges:
        transition_counts[state][target] = count
        predecessors[target].add(state)
    transition_probs = {}
    for state, counts in transition_counts.items():
        total = sum(counts.values())
        transition_probs[state] = {
            target: n / total for target, n in counts.items() if target is not None
        }
    eliminated = _eliminate_sparse_states(transition_probs, predecessors)
    if len(transition_probs) > MAX_DENSE_STATES:
        raise ValueError(
            f"Expected at most {MAX_DENSE_STATES:,} well-connected activities."
        )

    state_index = {state: n for n, state in enumerate(transition_probs)}
    system_matrix = np.eye(len(transition_probs))
    for state, probs in transition_probs.items():
        system_matrix[
            state_index[state], [state_index[target] for target in probs]
        ] -= list(probs.values())
    dense_visits = np.linalg.inv(system_matrix)
    sparse_visits = {}

    def get_visits(source: int, target: int) -> float:
        visits = sparse_visits.get((source, target))
        return (
            dense_visits[state_index[source], state_index[target]]
            if visits is None
            else visits
        )

    for state, loop_factor, in_edges, out_edges in reversed(eliminated):
        for target in {*in_edges, CONVERTED}:
            sparse_visits[state, target] = loop_factor * sum(
                p * get_visits(k, target) for k, p in out_edges.items()
            )
        for source in [*{*out_edges, START}, state]:
            sparse_visits[source, state] = loop_factor * sum(
                p * get_visits(source, i) for i, p in in_edges.items()
            )
        sparse_visits[state, state] += loop_factor
    return {
        j: get_visits(START, j) / get_visits(j, j) * get_visits(j, CONVERTED)
        for j in transition_counts
    }


def compute_removal_effects(paths: DataFrame) -> DataFrame:
    """Compute the conversion probability with and without each activity, and its removal effect.

    ``paths`` comes from ``build_adoption_paths``. Spark aggregates it into a Markov chain with one
    state per activity, regardless of the number of organisations. Solving that chain once covers
    all activities and paths of any length.
    """
    transitions = checkpoint_to_shared_folder(count_transitions(paths))
    edges = collect_bounded(transitions.drop(ACTIVITY_COL), MAX_EDGES, "distinct steps")
    conversion_probs = compute_conversion_probabilities(
        sorted(edges, key=lambda edge: (edge.state, edge.next or 0))
    )
    baseline_prob = conversion_probs[START]
    rows = (
        (state, baseline_prob, max(baseline_prob - prob, 0.0))
        for state, prob in conversion_probs.items()
    )
    schema = "state long, conv_with double, conv_without double"
    conversion_by_state = create_local_dataframe(paths.sparkSession, rows, schema)
    activity_lookup = transitions.select(ACTIVITY_COL, "state").dropna().distinct()
    effect = 1 - try_divide("conv_without", "conv_with")
    return (
        activity_lookup.join(conversion_by_state, "state")
        .drop("state")
        .withColumn("removal_effect", effect)
    )
