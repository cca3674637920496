"""DataFrame-to-DataFrame transformations.

The operators share two record types:

* a *click* has ``user_id`` (numeric or string) and ``event_ms``, both non-null;
* a *span* aggregates several clicks of one user, and has ``user_id``, ``t_in`` and ``t_out`` (the
  earliest and latest event times) and ``visits`` (the click count). Windows and sessions are spans.

A single bot may generate a third of all clicks, so to avoid skew no operator shuffles clicks by
user alone. Clicks are pre-aggregated to one span per user and minute. Downstream work per user is
then bounded by the length of the history (1,440 rows a day), regardless of click volume.
"""
