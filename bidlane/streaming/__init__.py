"""Live tables maintained by Structured Streaming.

Each table stores its data and checkpoint in one folder; use a new folder to start from scratch. `follow` starts or
resumes the streaming query, and `read` returns the current rows. Offers can arrive weeks late and must still be
counted, so no stream uses a watermark. To avoid unbounded state store growth, state is persisted in stored tables.
"""
