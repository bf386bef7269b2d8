"""Workforce jobs and reports: logins, payroll, salaries, shifts and the supervisor hierarchy."""
