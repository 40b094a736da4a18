"""tributary: Spark jobs for operational data.

Three families of tables are maintained with the DataFrame API:

* telemetry - nested bus-position snapshots become clean, deduplicated pings
  (Silver) and hourly activity and reporting-interval tables (Gold), in batch
  or as a file stream;
* inventory - a weekly stock ledger becomes a star schema with upserted
  dimensions, weekly and current-stock facts, alerts, demand forecasts and
  safety-stock recommendations;
* cases - court-case registration requests, a log of JSON statuses and landed
  search responses become a current case table.

Generic operators live in ``tributary.operators``, column expressions in
``tributary.functions``, readers and writers in ``tributary.sources``, the
table builders and runnable jobs in ``tributary.plans`` and the streaming flow
in ``tributary.streaming``.
"""

__version__ = "0.1.0"
