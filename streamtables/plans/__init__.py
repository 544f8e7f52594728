"""Ready-made jobs. Each takes a session and the folder holding the input tables.

- ``words``: running, per-batch and per-slice word counts of socket lines and text topics,
  fan-out to two topics, and upserts into a keyed target.
- ``search``: the comma-separated search log as a table, as Avro records, and as running
  term counts published or upserted; a count started at the latest offsets.
- ``counters``: framed schema-registry Avro counter messages decoded, landed, summed in SQL
  or as columns, relayed as text, re-encoded and published, and handled with offset commits.
- ``documents``: JSON documents with fixed, stored and inferred schemas, Avro round trips,
  and Avro container files.
- ``cells``: the wide-column cell table and its change log: gets, scans, ranges, puts,
  deletes, family drops and whole-log replays in batch or as a stream.
- ``changes``: counters and users' searches as their newest messages leave them.
- ``gateways``: gateway status messages as typed rows.
- ``registry_refresh``: decoding while schemas are still being registered.
- ``delivery``: messages of a topic read again, sent again or missing.

``python -m streamtables --list`` lists every job with its one-line purpose.
"""
