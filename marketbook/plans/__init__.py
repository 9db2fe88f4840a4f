"""End-to-end jobs (``jobs``) and ready-made reports over a table folder (``warehouse``)."""
