"""Structured Streaming jobs that keep tables current as files arrive in a site's tables.

A job takes a session, ``data_dir`` and, optionally, ``out_dir`` and ``interval``. Its tables and its
progress are kept in ``out_dir``, so starting it again on the same folder carries on where it stopped,
without losing or doubling rows. By default it works off what has arrived, stops and returns its table.
With an ``interval`` such as ``"5 minutes"`` it keeps running.

Notes are filed months late and must still count, so no job has a watermark. To keep the state small
all the same, text is searched before anything is remembered, and the state holds only ids, dates and findings.
"""
