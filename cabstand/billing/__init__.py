"""Billing checks: reversals, duplicate records, meter overcharging and tariff changes."""
