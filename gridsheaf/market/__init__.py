"""Market analyses over typed, current report rows: output, prices, offers, owners and notices."""
