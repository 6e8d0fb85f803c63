"""Structured Streaming jobs that incrementally update tables from routing, shipment, invoice and prediction rows."""
