"""Inventory management: request processing, audit logging, alerts and stock reports."""
