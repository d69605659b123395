"""Plans for the shared mailbox's list exports and service report."""
