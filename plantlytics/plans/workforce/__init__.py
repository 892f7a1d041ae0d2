"""Attendance, shifts, overtime and pay."""
