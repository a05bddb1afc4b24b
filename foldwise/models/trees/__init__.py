"""Random forests, extremely randomized trees and boosted trees."""
