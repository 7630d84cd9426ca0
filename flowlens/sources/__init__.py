"""Readers, payload decoders and the output table store."""
