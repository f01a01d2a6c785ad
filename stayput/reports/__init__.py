"""Reporting tables for the admin dashboard and the subscription screen."""
