"""Jobs with side effects: snapshot publishing, outbox appends, request tables."""
