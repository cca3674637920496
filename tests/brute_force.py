"""Brute-force reference implementations in plain Python, used to verify the Spark plans."""

from collections import Counter, defaultdict
from itertools import combinations

import numpy as np


def group_times_by_user(clicks):
    times = defaultdict(list)
    for user, time in sorted(clicks):
        times[user].append(time)
    return times


def windows(clicks, length, slide=None):
    """Return (user, window start, min time, max time, click count) for each user and window."""
    slide = slide or length
    times_by_window = defaultdict(list)
    for user, time in clicks:
        for start in range(time - time % slide, time - length, -slide):
            times_by_window[user, start].append(time)
    return sorted(
        (*key, min(times), max(times), len(times))
        for key, times in times_by_window.items()
    )


def split_into_sessions(clicks, gap):
    """Return a (user, click times) pair for each session."""
    sessions = []
    for user, time in sorted(clicks):
        if sessions and sessions[-1][0] == user and time - sessions[-1][1][-1] <= gap:
            sessions[-1][1].append(time)
        else:
            sessions.append((user, [time]))
    return sessions


def summarize_sessions(clicks, gap):
    return [
        (user, times[0], times[-1], len(times))
        for user, times in split_into_sessions(clicks, gap)
    ]


def passed_clicks(clicks, length, threshold):
    """Simulate the bot-blocking feedback loop click by click and return the unblocked clicks."""
    counts = Counter()
    blocked_from = {}
    unblocked_clicks = []
    for user, time in sorted(clicks):
        if time < blocked_from.get(user, time + 1):
            unblocked_clicks.append((user, time))
            start = time - time % length
            counts[user, start] += 1
            if counts[user, start] > threshold:
                blocked_from[user] = start + length
    return unblocked_clicks


def compute_expiring_blocks(clicks, length, threshold, ttl):
    blocks = []
    for user, times in group_times_by_user(clicks).items():
        expires_at, block_number = times[0] - length, 0
        for start, count in sorted(
            Counter(time - time % length for time in times).items()
        ):
            if start >= expires_at and count > threshold:
                expires_at, block_number = start + length + ttl, block_number + 1
                n_blocked = sum(start + length <= time < expires_at for time in times)
                blocks.append((user, block_number, start + length, count, n_blocked))
    return blocks


def find_rolling_window_bots(clicks, length, threshold):
    bots = []
    for user, times in group_times_by_user(clicks).items():
        rates = {
            time: sum(time - length < other <= time for other in times)
            for time in times
        }
        breach_times = [time for time, rate in rates.items() if rate > threshold]
        if breach_times:
            max_tumbling_count = max(Counter(time // length for time in times).values())
            bots.append(
                (
                    user,
                    breach_times[0],
                    max(rates.values()),
                    max_tumbling_count <= threshold,
                )
            )
    return bots


def sessionize_with_watermark(batches, gap):
    """Return the emitted sessions and the number of clicks dropped as late."""
    emitted = []
    n_dropped = 0
    pending_clicks = []
    watermark = -np.inf
    for clicks in batches:
        active_clicks = pending_clicks + clicks
        pending_clicks = []
        new_watermark = max([watermark, *(time for _, time in clicks)])
        for user, times in split_into_sessions(active_clicks, gap):
            if times[-1] + gap <= watermark:
                n_dropped += len(times)
            elif times[-1] + gap <= new_watermark:
                emitted.append((user, times[0], times[-1], len(times)))
            else:
                pending_clicks += [(user, time) for time in times]
        watermark = new_watermark
    return sorted(emitted), n_dropped


def compute_store_resets(calls, ttl):
    """Return the store's reset times. ``calls`` are (time, command) pairs in execution order."""
    reset_times, expires_at = set(), None
    for time, command in calls:
        if expires_at is not None and expires_at <= time:
            reset_times.add(expires_at)
            expires_at = None
        if command == "flush":
            reset_times.add(time)
            expires_at = None
        elif command == "expire" and expires_at is None:
            expires_at = time + ttl
    return sorted((reset_times | {expires_at}) - {None})


def find_bot_rings(windows_by_user):
    neighbors = {user: set() for user in windows_by_user}
    for left, right in combinations(windows_by_user, 2):
        if len(windows_by_user[left] & windows_by_user[right]) >= 2:
            neighbors[left].add(right)
            neighbors[right].add(left)
    rows = []
    for user in neighbors:
        component, frontier = set(), {user}
        while frontier:
            component |= frontier
            frontier = (
                set().union(*(neighbors[member] for member in frontier)) - component
            )
        rows.append((user, min(component), len(component), len(neighbors[user])))
    return sorted(rows)


def fit_gaussian_mixture(values, means, iterations):
    """Fit mixture weights, means and standard deviations with textbook expectation-maximisation."""
    x = np.array(values)[:, None]
    means = np.array(means)
    weights = np.array([0.5, 0.5])
    stddevs = np.array([1.0, 1.0])
    for _ in range(iterations):
        density = weights / stddevs * np.exp(-(((x - means) / stddevs) ** 2) / 2)
        responsibilities = density / density.sum(axis=1, keepdims=True)
        effective_counts = responsibilities.sum(axis=0)
        weights = effective_counts / len(x)
        means = (responsibilities * x).sum(axis=0) / effective_counts
        stddevs = np.maximum(
            np.sqrt(
                (responsibilities * (x - means) ** 2).sum(axis=0) / effective_counts
            ),
            0.01,
        )
    return weights, means, stddevs


def compute_roc_auc(scores_and_labels):
    """Compute the area under the ROC curve from (score, true label) pairs."""
    positive = np.array([score for score, label in scores_and_labels if label])[:, None]
    negative = np.array([score for score, label in scores_and_labels if not label])
    return (positive > negative).mean() + (positive == negative).mean() / 2


def simulate_shared_store(clicks, calls, length=60_000, threshold=80, ttl=120_000):
    """Return (run, leaderboard, user, score) rows. ``calls`` are (time, id, command) tuples."""
    events = [(time, 0, call_id, command) for time, call_id, command in calls]
    for user, start, _, last, count in windows(clicks, length):
        events.append((start + length, 1, ("viewers", user), count))
        if count > threshold:
            events.append((start + length, 1, ("bots", user), last))
    for user, first, last, _ in summarize_sessions(clicks, length):
        events.append((last + length, 1, ("engagement", user), last - first))
    end = max((time for _, time in clicks), default=-np.inf)
    runs, expires_at = [{}], None
    for time, is_write, key, value in [
        *sorted(e for e in events if e[0] <= end),
        (end, 0, 0, ""),
    ]:
        if expires_at is not None and expires_at <= time:
            runs[-1] = {
                entry: score for entry, score in runs[-1].items() if entry[0] == "bots"
            }
            expires_at = None
        if is_write:
            runs[-1][key] = value
        elif value == "flush":
            runs, expires_at = [*runs, {}], None
        elif value == "expire" and expires_at is None:
            expires_at = time + ttl
    return sorted(
        (run, *key, scores[key]) for run, scores in enumerate(runs) for key in scores
    )
