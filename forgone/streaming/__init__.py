"""Streaming jobs that keep stored tables up to date as files are added to the input tables.

Records may arrive out of order and arbitrarily late, so no job uses a watermark. Each job
produces the same final result as a batch run over all records. Restarting a job with the same
``out_dir`` resumes from its checkpoint. A job stops after processing all available input unless
it is given a trigger ``interval``. The ``sql`` folder defines the equivalent results in plain SQL.
"""
