"""Runnable jobs: ``job(spark, data_dir, ...) -> DataFrame``.

A job reads the tables it needs from ``data_dir``, runs its plan, performs
the writes the job is responsible for (text exports, saved tables, quarantine,
maintained tables) under a fresh folder of the session's shared checkpoint
root -- or under ``out_dir`` when given -- and returns the result as a
DataFrame.
"""
