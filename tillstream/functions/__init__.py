"""Column helpers shared by the jobs: dates, money and text cleaning."""
