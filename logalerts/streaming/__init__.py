"""Long-running jobs on Structured Streaming.

Every job takes its trigger as keyword arguments for ``DataStreamWriter.trigger``
(the default is the job's natural interval) and keeps its progress in a
checkpoint folder, so a stopped job resumes where it left off.  Writes made
per micro-batch overwrite a partition named after the batch id, so a batch
replayed after a failure leaves one copy.
"""
