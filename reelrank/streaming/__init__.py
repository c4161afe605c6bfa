"""Streaming jobs.

Each job is a function of ``(spark, data_dir, output_dir)`` that processes all available messages, stops, and returns
its stored result. Rerunning it with the same ``output_dir`` resumes from its checkpoints. Pass a
:class:`~.runner.FeedConfig` to read from Kafka or keep the job running.

No job uses a watermark, because ratings can arrive months late and none may be dropped. Running aggregates are
therefore kept in stored tables, and the state store holds only deduplication keys.
"""
