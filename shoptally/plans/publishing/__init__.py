"""Published analytics outputs: the daily snapshot, the nightly mart and initial installation."""
