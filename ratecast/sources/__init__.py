"""Source tables: schemas, readers, ingest (latest record, copy removal, header and
label checks) and the prediction file sink."""
