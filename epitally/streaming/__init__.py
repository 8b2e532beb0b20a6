"""Structured Streaming jobs that update a store as files arrive in landing folders.

Each function returns a configured ``DataStreamWriter``. Start it with any trigger, or use ``run_available_now``
to process the available files and stop. Checkpoints are kept in the store, so a restart resumes from there.

No watermark is set: surveillance data can arrive months late and must still be processed.
"""
