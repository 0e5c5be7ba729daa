"""Validated bulk changes. Each operator maps a `Database` and a request log to a `ChangeResult`.

Unless an operator documents otherwise:

* it processes only the requests for its own operation, and deduplicates redelivered requests;
* arguments match stored rows case-insensitively, and writes preserve the stored casing;
* all validation runs against the state before the batch;
* when valid requests conflict, the one with the lowest `request_seq` wins;
* a rejected request has no effect and does not raise an exception.

Lookups read a state filtered to the rows the requests can affect, and results are incremental edits
to the stored tables. Shuffle and write volume therefore scale with the batch size.
"""
