"""pitchlink: link a football player roster to a match-event log on Spark and report on the result.

The two sources share no key. Players are linked through normalised names and club names in
four rounds that go from strict to loose; the linked events are rolled up into one summary row per
linked player and roster id, and reports and audits run on that summary.

Sub-packages:

- ``sources``: declared schemas, readers for CSV and Parquet, and a store for the job's tables.
- ``functions``: column expressions for name and club normalisation.
- ``operators``: reusable DataFrame operators (blocking rules, deduplication, statistics,
  graph components, sketches, model fitting).
- ``plans``: the football jobs built from those pieces.
- ``streaming``: Structured Streaming versions of the event jobs.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
