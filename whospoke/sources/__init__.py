"""Readers: corpus tables, annotation documents, file listings, audio and catalogues."""
