"""Clinics: late payment fines, public service for doctors, visit reports and files."""
