"""Lending plans: borrower rewards, deferrals, statements, arrears and late-payment risk."""
