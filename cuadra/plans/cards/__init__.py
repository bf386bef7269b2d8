"""Store cards: loyalty points, the cash advance levy and card usage reports."""
