"""Attendance, agent sessions, identities and workforce KPIs."""
